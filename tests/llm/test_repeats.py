"""Repeated strings against a dictionary of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from laborstats.llm.repeats import drop_repeated_strings
from laborstats.llm.runindex import RunIndex


def without_repeats(texts, length):
    places = {}
    texts = [(t or "").encode() for t in texts]
    for doc, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at:at + length], []).append((doc, at))
    gone = [[False] * len(t) for t in texts]
    for found in places.values():
        for doc, at in found if len(found) > 1 else ():
            gone[doc][at:at + length] = [True] * length
    return [(bytes(b for b, g in zip(t, own) if not g), len(t), sum(own), sum(b and not a for a, b in zip([False, *own], own)))
            for t, own in zip(texts, gone)]


@pytest.fixture(scope="module")
def texts(prose, odd_texts):
    notice = "This invented notice stands in many texts. " * 2
    copies = [prose(70, 200)] * 4 + [prose(70, 200)[:700] + " changed " + prose(70, 200)[700:]]
    around = [prose(s, 40) + notice + prose(s + 500, 40) for s in range(100, 140)]
    shared = [prose(s, 30) + prose(90, 60)[s:s + 260] + prose(s, 10) for s in range(30)]
    # text that goes in circles, a control character, and a match of one byte too few
    circles = ["ab" * 400, "x" * 199, "x" * 200, "y" * 201, prose(60, 90)[:299] + "\0" + prose(61), "q" + prose(60, 90)[100:299] + "r"]
    return odd_texts[:-2] + odd_texts[-1:] + copies + around + shared + circles


@pytest.mark.parametrize("length, kinds", [(200, 1 << 14), (100, 1 << 14), (100, 3)])
def test_kept_bytes_match_a_dictionary_of_strings(spark, texts, length, kinds):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    got = drop_repeated_strings(docs.repartition(5), length, kinds).orderBy("doc_id").collect()
    assert [(bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got] == without_repeats(texts, length)


def test_rows_without_an_id_and_empty_tables(spark, prose):
    text = prose(3, 100)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text)], "doc_id bigint, text string")
    assert [r["n_removed"] for r in drop_repeated_strings(docs).collect()] == [0, 0, 0]
    assert drop_repeated_strings(docs.limit(0)).collect() == []


def test_index_gives_the_longest_match_of_every_place():
    draw = random.Random(8)
    for _ in range(60):
        texts = ["".join(draw.choices("ab", k=draw.randint(0, 25))) for _ in range(draw.randint(1, 6))]
        joined = np.array([ord(c) for c in "".join(t + "\0" for t in texts)], np.int16)
        index, tails = RunIndex(joined), [t[i:] + "\0" for t in texts for i in range(len(t) + 1)]
        for at, (tail, found) in enumerate(zip(tails, index.matches())):
            best = 0
            for other, match in enumerate(tails):
                same = next((i for i, (a, b) in enumerate(zip(tail, match)) if a != b or a == "\0"), 0)
                best = max(best, same * (other != at))
            assert found == best


def test_copies_add_no_runs(prose):
    once = np.array([*prose(4, 300).encode(), 0], np.int16)
    assert RunIndex(np.tile(once, 20)).runs < RunIndex(once).runs + 25
