"""Quality rules, line deduplication, mixing, URL filters and main text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laborstats.llm.lines import drop_common_lines
from laborstats.llm.mixture import mix_sources
from laborstats.llm.quality import (
    bucket_count, fit_log_ratios, judge_quality, text_statistics, toxic_tokens, with_score)
from laborstats.llm.templates import extract_main_text, main_text
from laborstats.llm.urls import GlobSet, SiteRule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_a_plain_count(spark, odd_texts):
    texts = [*odd_texts, "a b c a b c d", "x\ny\nx\n\n\n x", "a a a a", "# <b> 50% | &"]
    rows = text_statistics(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")).collect()
    assert {r["id"]: tuple(r["stats"]) for r in rows} == {i: statistics(t) for i, t in enumerate(texts)}


def test_quality_keeps_trusted_prose_and_drops_marked_up_junk(spark, prose):
    good = [(i, re.sub(r"\b(\w\w)\w+", r"\1", prose(i, 200))) for i in range(40)]  # few different words, as in a language
    junk = [(100 + i, re.sub(" ", "### ", text)) for i, text in good[:20]]
    docs = spark.createDataFrame([*good, *junk, (None, good[3][1]), (900, None)], "doc_id long, text string").withColumn("kept", F.lit("x"))
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(100 + i, 0) for i in range(10)] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels, buckets=500).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in junk) and not kept[900]
    assert kept[None]


def test_quality_without_labels_keeps_what_passes_the_base_rules(spark, prose):
    docs = spark.createDataFrame([(1, prose(1)), (2, "short")], "doc_id long, text string")
    rows = judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), buckets=100).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {1: True, 2: False}


def test_buckets_follow_the_corpus(spark):
    sizes = [bucket_count(spark.range(n).selectExpr("repeat('some text ', 100000) AS text")) for n in (0, 1, 400, 1600)]
    assert sizes[0] == sizes[1] == 10_000 and sizes[2] == 20_000 and sizes[3] == 40_000


def test_single_words_count_in_any_case(spark, prose):
    docs = spark.createDataFrame([(i, f"{prose(i)} {'mark' if i % 2 else 'plain'} {prose(100 + i)}") for i in range(40)], "doc_id long, text string")
    ratios = fit_log_ratios(docs, docs.where("doc_id % 2 = 0"), 5000)
    found = with_score(spark.createDataFrame([("plain",), ("PLAIN",), ("mark",), ("Mark",), ("",), (None,)], "text string"), ratios)
    score = {r["text"]: r["score"] for r in found.collect()}
    assert score["plain"] == score["PLAIN"] > 0.3 and score["mark"] == score["Mark"] < -1
    assert score[""] is None and score[None] is None


def test_toxic_documents_are_not_trusted(spark, prose):
    # insults made up for the test; the documents are well written otherwise
    texts = [re.sub(r"\b(\w\w)\w+", r"\1", prose(i, 200)) for i in range(60)]
    docs = spark.createDataFrame([(i, re.sub(r"((?:\S+ ){9})", r"\1grobzak ", t) if i % 3 == 0 else t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels, buckets=2000).collect()}
    assert kept == {i: i % 3 > 0 for i in range(60)}


def test_a_few_insults_are_enough(spark, prose):
    # insults made up for the test: two among 300 words, which a mean over the text would not show
    texts = [re.sub(r"\b(\w\w)\w+", r"\1", prose(i, 300)) for i in range(80)]
    docs = [(i, f"{t[:200]} Grobzak! {t[200:500]} grobzak {t[500:]}" if i % 4 == 0 else t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    judged = judge_quality(spark.createDataFrame(docs, "doc_id long, text string").withColumn("toxicity", F.lit("x")), labels, buckets=2000)
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {i: i % 4 > 0 for i in range(80)}


def test_copies_and_repeated_words_mark_nothing(spark, prose):
    rows = ([(i, f"{prose(1)} copied {prose(2)}", 1) for i in range(30)] + [(50, "often " * 3 + " often ".join(prose(3).split()), 1)]
            + [(60 + i, f"{prose(60 + i)} grobzak {prose(160 + i)}", 1) for i in range(20)]
            + [(100 + i, prose(100 + i), 0) for i in range(50)] + [(None, None, 1), (200, "", 0), (201, "grobzak", None)])
    schema = "doc_id long, text string, toxic int"
    assert toxic_tokens(spark.createDataFrame(rows, schema)) == ["grobzak"]
    assert toxic_tokens(spark.createDataFrame(rows[:40], schema)) == toxic_tokens(spark.createDataFrame([], schema)) == []


def test_lines_go_where_they_are_common(spark):
    rows = [(i, "a", f"own {i}\n  Menu \n\nrare") for i in range(6)] + [(9, "b", "Menu\nrest"), (10, None, "Menu"), (11, "a", None)]
    found = drop_common_lines(spark.createDataFrame(rows, "id int, site string, text string"), "site", 0.5, 5).collect()
    texts = {r["id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found}
    assert texts[0] == ("own 0\n", 4, 2)
    assert texts[9] == ("Menu\nrest", 2, 0) and texts[10] == ("Menu", 1, 0) and texts[11] == (None, 0, 0)


def test_mixture_meets_its_targets(spark, prose):
    rows = [(i, s, prose(i, 5 + i % 40)) for i in range(900) for s in ["b", "a", None, "c"][i % 4:i % 4 + 1]] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit(1), "target": F.lit("x")})
    first, second = (sorted(map(tuple, mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "copies").collect()), key=repr)
                     for _ in range(2))
    assert first == second and len(first) == len(rows)
    sizes, targets, taken = Counter(), {}, Counter()
    for _, source, size, whole, target, copies in first:
        sizes[source] += size
        taken[source] += size * copies
        targets[source] = target
        assert copies <= 2
    total = 1.5 * sum(sizes.values())
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    full = {s for s in sizes if abs(targets[s] - 2 * sizes[s]) < 1e-6}
    level = (total - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in sizes if s not in full)
    for s in sizes:
        assert targets[s] == pytest.approx(min(level * weights[s], 2 * sizes[s]))
        assert taken[s] == pytest.approx(targets[s], rel=0.02)


def test_mixture_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


@pytest.mark.parametrize("pattern, text, fits", [
    ("a*c", "abbc", True), ("a*c", "ab/c", False), ("a**c", "ab/c", True), ("a?c", "abc", True), ("a?c", "ac", False),
    ("*.x/**", "b.x/y/z", True), ("x" * 70 + "*", "x" * 90, True), ("x" * 70, "x" * 69, False), ("**", "", True)])
def test_globs(pattern, text, fits):
    assert GlobSet(["q", pattern]).matches([b"", text.encode(), b"q"])[1].tolist() == [False, fits]


def test_the_longest_site_rule_wins(spark):
    rules = [SiteRule("allow", "org", "/"), SiteRule("block", "ex.org", "/a")]
    urls = ["http://WWW.ex.org/ab?q", "http://ex.org/b", "http://notex.org/a", "ftp://x.casino.net", None, "no scheme", "http://ex.org?x"]
    rows = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string").withColumn("host", F.lit(1)), rules).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("www.ex.org", "/ab", "ex.org/a", "block"), ("ex.org", "/b", "org/", "allow"), ("notex.org", "/a", "org/", "allow"),
        ("x.casino.net", "", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("ex.org", "", None, "allow")]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<head><title>T</title></head><body class="has-sidebar"><header>Site</header><div id=cookie-notice>Cookies</div>
      <article><header><h1>Big &amp; bold</h1></header><p>One <b>two</b>\n three<br>four<p>Five <script>var t="</p>";</script>six
      <ul><li>item <a href=x>link</a><li>second</ul><aside>side</aside><section class="comments"><p>No!</p></section>
      <p>1 < 2</article><footer>&copy;</footer>"""
    assert main_text(page).split("\n\n") == ["Big & bold", "One two three four", "Five six", "item link", "second", "1 < 2"]
    assert main_text(None) == main_text("") == ""


def test_names_that_only_resemble_a_menu_stay_in_an_article():
    page = "<article><p>a</p><div id='related-work'>b</div><p class=ad-hoc>c</p><p class='x search-engine-history'>d</p><div class='comment-list'>e</div></article>"
    assert main_text(page) == "a\n\nb\n\nc\n\nd"


def test_deeply_nested_pages_take_memory_in_proportion():
    depth = 100_000
    assert main_text("<div>" * depth + "deep" + "<p>x</p>" * 3 + "</div>" * depth) == "deep\n\nx\n\nx\n\nx"


def test_text_repeated_on_a_site_is_its_template(spark, prose):
    body = "<div><p>Read our magazine</p></div><div><p>{}</p></div>"
    rows = [(i, f"http://a.net/{i}", body.format(prose(i, 5))) for i in range(8)] + [
        (20, "http://b.net/1", body.format("other")), (21, None, None), (22, "http://a.net/9", "")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[3] == prose(3, 5) and texts[20] == "Read our magazine\n\nother" and texts[21] == texts[22] == ""
