"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

The patterns find well-formed addresses and numbers.  The random field scores
whole spans of words, so it also finds numbers written another way, and secrets
such as access tokens; one dynamic program chooses boundaries and kinds together.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import read_table

#: Kinds that a pattern defines, and all kinds.
EXACT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*EXACT_KINDS, "secret")
OUTSIDE = "-"
#: Documents whose spans train the model, at most: those of lowest id hash with a digit or an at sign.
TRAINING_DOCS = 2000
#: Characters around digits and at signs that the model learns from in each of them, at most.
TRAINING_CHARS = 2000
#: Words of a span, at most; steps of training; its rate.
MAX_WORDS, EPOCHS, RATE = 6, 4, 0.3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits does, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Secrets that the model learns from: a long value with a digit, after a name that says what it is.
_NAMED_SECRET = re.compile(
    r"(?:token|key|secret|password|passwd|pwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?((?=[A-Za-z_+/-]{0,40}[0-9])[A-Za-z0-9_+/=-]{12,})", re.I)
_CLUE = re.compile(r"[0-9@]\S*")
_CUES = frozenset("tel phone call fax mobile cell ip host card visa mastercard mail email contact token key secret password passwd pwd".split())


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The well-formed spans (kind, start, end) of a text, by kind and start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def clue_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an at sign, as (start, end) of each word.
    Nothing else can be in a span, so the rest of a text needs no search."""
    run: list[tuple[int, int]] = []
    for m in _CLUE.finditer(text):
        start, end = m.span()
        floor = run[-1][1] if run else 0
        while start > floor and not text[start - 1].isspace():
            start -= 1
        if run and text[floor:start] not in (" ", "  "):
            yield run
            run = []
        run.append((start, end))
    if run:
        yield run


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in "\"'<>[{,;:":
        start += 1
    while end > start and text[end - 1] in "\"'<>[]{},;:.!?#$%&*":
        end -= 1
    return start, end


def features(text: str, start: int, end: int, words: int) -> tuple[str, ...]:
    """What a whole span looks like."""
    span = text[slice(*_trim(text, start, end))]
    digits = _digits(span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: "9" * min(len(m[0]), 5), span))
    before = text[max(0, start - 24):start].split()
    cue = next((w for w in reversed(before) if w not in ("=", ":", '"', "'")), "").strip(":=.,(\"'").lower()
    letters = sum(c.isalpha() for c in span)
    mixed = len(re.findall(r"[0-9](?=[^\W\d_])", span))
    return (
        f"shape {shape}", f"digits {min(len(digits), 20)}", f"words {words}", f"letters {min(letters, 3)}",
        f"marks {''.join(sorted(set(span) & set('@+().-:/')))}",
        f"mixed {min(mixed, 4)} {min(len(span) // 8, 4)}",
        f"card {12 < len(digits) < 20 and letters == 0 and luhn(digits)}", f"cue {cue if cue in _CUES else ''}")


class SpanModel:
    """A semi-Markov conditional random field over the words of a run."""

    labels = (OUTSIDE, *KINDS)

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def _segments(self, text: str, run: list[tuple[int, int]]) -> Iterator[list[tuple[int, str, tuple[str, ...], float]]]:
        """For each place, the segments that end there: start, label, features and score."""
        for end in range(1, len(run) + 1):
            here = []
            for start in range(max(0, end - MAX_WORDS), end):
                seen = features(text, run[start][0], run[end - 1][1], end - start)
                for label in self.labels if end - start == 1 else KINDS:
                    here.append((start, label, seen, sum(self.weights.get((label, f), 0.0) for f in seen)))
            yield here

    def _step(self, before: str, label: str) -> float:
        return self.weights.get((before, f"then {label}"), 0.0)

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The best spans: label, first word and the word after the last."""
        scores = [{OUTSIDE: 0.0}]  # of the last places, as far as a span reaches back
        back = bytearray()  # for each place and label, the best segment's words and the label before it
        for end, here in enumerate(self._segments(text, run), 1):
            top: dict[str, tuple[float, int, str]] = {}
            for start, label, _, score in here:
                value, before = max((v + self._step(k, label), k) for k, v in scores[start - end].items())
                if label not in top or value + score > top[label][0]:
                    top[label] = (value + score, end - start, before)
            for label in self.labels:
                _, size, before = top.get(label, (0.0, 0, OUTSIDE))
                back += bytes((size, self.labels.index(before)))
            scores = [*scores[1 - MAX_WORDS:], {k: v[0] for k, v in top.items()}]
        found, at = [], len(run)
        label = max(scores[-1], key=scores[-1].get)
        while at:
            place = 2 * ((at - 1) * len(self.labels) + self.labels.index(label))
            if label != OUTSIDE:
                found.append((label, at - back[place], at))
            at, label = at - back[place], self.labels[back[place + 1]]
        return found[::-1]

    def learn(self, text: str, run: list[tuple[int, int]], truth: dict[tuple[int, int], str]) -> None:
        """One step up the likelihood of the true spans (first word, word after the last: label)."""
        segments, n = list(self._segments(text, run)), len(run)

        def add(values: list[float]) -> float:
            top = max(values)
            return top + math.log(sum(math.exp(v - top) for v in values))

        forward: list[dict[str, float]] = [{OUTSIDE: 0.0}]
        for here in segments:
            sums = defaultdict(list)
            for start, label, _, score in here:
                sums[label].append(score + add([v + self._step(k, label) for k, v in forward[start].items()]))
            forward.append({k: add(v) for k, v in sums.items()})
        backward: list[dict[str, float]] = [{} for _ in range(n)] + [dict.fromkeys(self.labels, 0.0)]
        for at in range(n - 1, -1, -1):
            sums = defaultdict(list)
            for end in range(at + 1, min(n, at + MAX_WORDS) + 1):
                for start, label, _, score in segments[end - 1]:
                    if start == at:
                        for before in forward[at]:
                            sums[before].append(self._step(before, label) + score + backward[end][label])
            backward[at] = {k: add(v) for k, v in sums.items()}
        total, change = backward[0][OUTSIDE], defaultdict(float)
        for end, here in enumerate(segments, 1):
            for start, label, seen, score in here:
                inside = label == OUTSIDE and not any(a <= start < b for a, b in truth)
                true = truth.get((start, end)) == label or inside
                for before, value in forward[start].items():
                    share = math.exp(value + self._step(before, label) + score + backward[end][label] - total)
                    change[before, f"then {label}"] -= share
                    true -= share
                for f in seen:
                    change[label, f] += true
        ends = {b: k for (_, b), k in truth.items()}
        for start, label in [(i, OUTSIDE) for i in range(n) if not any(a <= i < b for a, b in truth)] + [
                (a, k) for (a, _), k in truth.items()]:
            change[ends.get(start, OUTSIDE), f"then {label}"] += 1.0
        for key, value in change.items():
            self.weights[key] += RATE * value


def _other_ways(kind: str, span: str) -> Iterator[str]:
    """The same data as people also write it."""
    yield span
    digits = _digits(span)
    if kind == "phone" and len(digits) > 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        yield from (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}")


def train(texts: list[str]) -> SpanModel:
    """A model of the pattern spans in ``texts``, of other ways to write them, of secrets that
    are named as such, and of all other words with digits, which are outside."""
    examples = []
    for text in texts:
        known = pattern_spans(text)
        known += [("secret", *m.span(1)) for m in _NAMED_SECRET.finditer(text)
                  if not any(a < m.end(1) and m.start(1) < b for _, a, b in known)]
        for run in clue_runs(text):
            first, last = run[0][0], run[-1][1]
            inside = [(k, a, b) for k, a, b in known if first <= a and b <= last]
            if len(run) > 4 * MAX_WORDS or len(inside) > 1:
                continue
            if not inside and 8 <= len(_digits(text[first:last])) <= 12:
                continue  # unknown: it may be a phone number in another form
            before = text[max(0, first - 24):first]
            for way in _other_ways(inside[0][0], text[inside[0][1]:inside[0][2]]) if inside else [""]:
                kind, a, b = inside[0] if inside else ("", last, last)
                example = before + text[first:a] + way + text[b:last]
                words = [m.span() for m in re.finditer(r"\S+", example) if m.start() >= len(before)]
                a, b = len(before) + a - first, len(before) + a - first + len(way)
                held = [i for i, (x, y) in enumerate(words) if x < b and y > a] if inside else []
                if len(held) <= MAX_WORDS:
                    examples.append((example, words, {(held[0], held[-1] + 1): kind} if held else {}))
    model = SpanModel()
    for _ in range(EPOCHS):
        for example in examples:
            model.learn(*example)
    return model


def all_spans(text: str, model: SpanModel) -> list[dict]:
    """The pattern spans, and the model's spans that touch none of them."""
    known = pattern_spans(text)
    found = [{"kind": k, "start": a, "end": b, "exact": True} for k, a, b in known]
    for run in clue_runs(text):
        if all(any(a < y and x < b for _, a, b in known) for x, y in run):
            continue
        for kind, first, last in model.decode(text, run):
            start, end = _trim(text, run[first][0], run[last - 1][1])
            if start < end and not any(a < end and start < b for _, a, b in known):
                found.append({"kind": kind, "start": start, "end": end, "exact": False})
    return sorted(found, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def find_personal_data(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) and ``spans``, which replaces a column of that name:
    ``kind``, ``start`` and ``end`` in characters, and ``exact`` for those that a pattern finds.

    Spans are sorted by kind, then start.  A NULL text has none.
    """
    chosen = (docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike("[0-9@]")).select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    # the words with a digit or an at sign, and the two words before them
    clues = r"(?:\S{1,40}\s){0,2}[^\s0-9@]{0,40}[0-9@]\S{0,60}(?:\s\S{0,40}[0-9]\S{0,40}){0,5}"
    near = F.array_join(F.regexp_extract_all("text", F.lit(clues), F.lit(0)), "\n")
    texts = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", F.left(near, F.lit(TRAINING_CHARS)).alias("t"))
    model = docs.sparkSession.sparkContext.broadcast(
        dict(train([r["t"] for r in sorted(texts.collect(), key=lambda r: (r["doc_id"], r["t"]))]).weights))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,exact:boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans = SpanModel()
        spans.weights = model.value
        for texts in batches:
            yield pa.array([all_spans(t.as_py() or "", spans) for t in texts], kind)

    return docs.drop("spans").withColumn("spans", find("text"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: the count of each kind and a hash of the exact
    spans, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, EXACT_KINDS), F.sha2(listed(exact), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
