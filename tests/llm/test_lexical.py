"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from laborstats.llm import lexical
from laborstats.llm.lexical import Search, Signatures, rank_documents, terms


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    docs = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, total = len(docs), sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    for item, text in items:
        scores = []
        for doc, count in docs:
            length = 50 + 50 * count.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                                * (10 ** 9 * count[t] // (1000 * count[t] + 20 * length))
                                for t in set(words(text)) if count[t]), doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score < 0)


def test_ranks_match_a_full_scoring(spark, prose, odd_texts, monkeypatch):
    texts = odd_texts + [prose(s % 40, 5 + s % 90) for s in range(300)] + ["Straße, STRASSE! 42x42"]
    docs = list(enumerate(texts))
    items = [(f"q{s}", prose(s, 12)) for s in range(30)] + [("none", None), ("odd", "strasse 42X42 ça"), ("unknown", "qqqq")]
    want = sorted(ranked(docs, items, 7))
    for size in (lexical.ITEM_BYTES, 300):  # at once, and in several turns
        monkeypatch.setattr(lexical, "ITEM_BYTES", size)
        got = rank_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int"),
                             spark.createDataFrame(items, "item_id string, text string"), 7)
        assert sorted(map(tuple, got.collect())) == want


def test_signatures_never_miss_a_term(prose):
    counts = [Counter(terms(prose(s, 3 + 40 * s).encode())) for s in range(12)]
    names = sorted(set().union(*counts))
    held = Signatures(counts).may_hold(names)
    for level, low in enumerate(lexical.LEVELS):
        truth = np.array([[c[t] >= low for c in counts] for t in names])
        assert (held[level] >= truth).all() and held[level].mean() < truth.mean() + 0.1


def test_most_documents_are_excluded_unscored(prose):
    counts = [Counter(terms(prose(s, 60).encode())) for s in range(2000)]
    names = sorted(counts[5])[:10]
    search = Search([list(range(10))], names, [1000] * 10, 2000, sum(c.total() for c in counts), 5)
    for at in range(0, 2000, 250):
        search.add(list(range(at, at + 250)), counts[at:at + 250])
    assert max(search.best[0])[1] == -5 and search.scored < len(counts) / 2


def test_empty_tables(spark):
    docs, items = "doc_id bigint, text string", "item_id bigint, text string"
    for d, i in (([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])):
        assert rank_documents(spark.createDataFrame(d, docs), spark.createDataFrame(i, items)).collect() == []
