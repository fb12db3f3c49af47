"""URL filters: all wildcard rules in one bit-parallel automaton.

The rules' characters are the bits of a few machine words.  Reading one
character moves every rule on at once (Shift-And), for all URLs of a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import read_table


class SiteRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Rules for parts of sites; the longest that fits wins.
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)

#: Host patterns that are blocked where no site rule fits.
BLOCKED = tuple(f"*{word}**" for word in (
    "spam", "casino", "pills", "porn", "xxx", "viagra", "payday", "betting", "malware", "phishing"))

#: URLs times automaton words that are held at once.
_CELLS = 1 << 20


class GlobSet:
    """Patterns over ``host + path``: ``*`` is any run without a slash, ``**`` any run,
    ``?`` one character; the rest stands for itself."""

    def __init__(self, patterns: Sequence[str]):
        states: list[tuple[str, str]] = []  # the letter that leads on, and the star to wait at
        self.starts, self.ends = [], []
        for pattern in patterns:
            self.starts.append(len(states))
            star = ""
            for letter in pattern.encode().decode("latin-1"):
                if letter == "*":
                    star += letter
                else:
                    states.append((letter, star))
                    star = ""
            self.ends.append(len(states))
            states.append(("", star))
        self.words = -(-len(states) // 64) or 1
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for at, (letter, star) in enumerate(states):
            word, bit = divmod(at, 64)
            bit = np.uint64(1 << bit)
            if letter:
                self.step[slice(None) if letter == "?" else ord(letter), word] |= bit
            if star:
                self.stay[:, word] |= bit
            if star == "*":
                self.stay[ord("/"), word] &= ~bit

    def _bits(self, states: Sequence[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for at in states:
            out[at // 64] |= np.uint64(1 << at % 64)
        return out

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text, which patterns fit the whole of it."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")  # those still being read stay in front
        letters = np.frombuffer(b"".join(texts) or b"\0", np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        reading = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        active = np.tile(self._bits(self.starts), (len(texts), 1))
        for at, n in enumerate(reading):
            letter = letters[starts[:n] + at]
            now = active[:n]
            on = now & self.step[letter]
            moved = on << np.uint64(1)
            moved[:, 1:] |= on[:, :-1] >> np.uint64(63)
            active[:n] = moved | (now & self.stay[letter])
        out = np.empty((len(texts), len(self.ends)), bool)
        for i, end in enumerate(self.ends):
            out[order, i] = active[:, end // 64] >> np.uint64(end % 64) & np.uint64(1) == 1
        return out


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES,
               blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """``pages`` (with ``url``) and the columns ``host``, ``path``, ``rule`` and ``verdict``,
    which replace any of these names.

    ``rule`` is the host and path of the longest of ``rules`` that fits, and
    gives the verdict.  Otherwise a URL that fits a pattern of ``blocked`` is
    blocked, and the rest is allowed.  A NULL url, or one without ``://``, has
    an empty host and path.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    globs = [p for r in ranked for p in (f"{r.host}{r.path}**", f"*.{r.host}{r.path}**")]
    names = np.array([f"{r.host}{r.path}" for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + [None], object)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        automaton = GlobSet([*globs, *blocked])
        texts, found, said = urls.to_pylist(), [], []
        for at in range(0, len(texts), max(1, _CELLS // automaton.words)):
            hit = automaton.matches(texts[at:at + max(1, _CELLS // automaton.words)])
            fits = hit[:, 0:len(globs):2] | hit[:, 1:len(globs):2]
            first = np.where(fits.any(axis=1), fits.argmax(axis=1) if len(ranked) else 0, len(ranked))
            bad = np.where(hit[:, len(globs):].any(axis=1), "block", "allow")
            found.extend(names[first])
            said.extend(np.where(first < len(ranked), verdicts[first], bad))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(said, pa.string())],
                                          ["rule", "verdict"])

    after = F.when(F.instr("url", "://") > 0, F.substr("url", F.instr("url", "://") + 3))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), upper, upper.lower())
    return (
        pages.drop("host", "path", "rule", "verdict")
        .withColumns({"host": F.coalesce(host, F.lit("")),
                      "path": F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})
        .withColumn("_found", judge(F.concat("host", "path").cast("binary")))
        .select("*", "_found.*").drop("_found")
    )


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
