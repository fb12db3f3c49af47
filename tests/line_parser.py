"""A plain-Python, line-at-a-time statement of the file parsing rules.

Used only by the tests as a brute-force check of the Spark parser.
"""

from __future__ import annotations

import re
from decimal import Decimal

WS = r"[\s\x1c-\x1f]"
OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]


def strip(text: str) -> str:
    return re.sub(rf"^{WS}+|{WS}+$", "", text)


def split(line: str, dialect: str) -> list[str]:
    s = strip(line)
    return re.split(rf"{WS}{{2,}}|\t+", s) if dialect == "aligned" else s.split("\t")


def clean(token):
    if token is None:
        return None
    t = re.sub(rf"{WS}+", " ", strip(token))
    if re.fullmatch(r'"(?:[^"]|"")*"', t):
        return t[1:-1].replace('""', '"')
    return t if t != "" else None


def parse_files(lines, dialect: str):
    """``lines``: (file_name, line_no, line) triples.  Returns accepted rows
    keyed by (file, line_no) and reject reasons keyed the same way."""
    files: dict[str, dict[int, str]] = {}
    for name, no, line in lines:
        files.setdefault(name, {})[no] = line
    accepted, rejected = {}, {}
    for name, numbered in files.items():
        header = numbered[1]
        if strip(header.split("\t")[0]) != "series_id":
            continue
        names = [strip(n).lower() for n in strip(header).split("\t")]
        for no, line in numbered.items():
            if no == 1 or line == header:
                continue
            tokens = split(line, dialect)
            values = {n: clean(tokens[i] if i < len(tokens) else None) for i, n in enumerate(names)}
            reason = None
            if len(tokens) > len(names):
                reason = "too_many_fields"
            else:
                for col in OBSERVATION_COLUMNS[:4]:
                    if values.get(col) is None:
                        reason = f"null_{col}"
                        break
            if reason is None:
                year, value = values["year"], values["value"]
                if not re.fullmatch(r"[+-]?[0-9]+", year) or not -2**31 <= int(year) < 2**31:
                    reason = "bad_year"
                elif not re.fullmatch(r"[+-]?([0-9]{1,14}(\.[0-9]{0,4})?|\.[0-9]{1,4})", value):
                    reason = "bad_value"
            if reason:
                rejected[(name, no)] = reason
            else:
                accepted[(name, no)] = (
                    values["series_id"], int(values["year"]), values["period"],
                    Decimal(values["value"]).quantize(Decimal("0.0001")), values.get("footnote_codes"),
                )
    return accepted, rejected
