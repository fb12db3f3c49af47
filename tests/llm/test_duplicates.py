"""Near-duplicates, repeated passages, benchmark passages, personal data, the fixity audit and the pipeline."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from laborstats.llm.components import connected_components
from laborstats.llm.contamination import find_benchmark_text
from laborstats.llm.fixity import archive_records, differing_records
from laborstats.llm.fmindex import WordIndex
from laborstats.llm.passages import drop_repeated_passages, keyed_stretches, repeated_ranges, stretches, word_hashes
from laborstats.llm.pii import all_spans, find_personal_data, train
from laborstats.llm.simhash import near_duplicates, near_fingerprints, simhash


def fingerprint(text):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicates_equal_a_comparison_of_all(spark, odd_texts, prose):
    long = prose(7, 400).split()
    near = [" ".join(long[:i] + ["changed"] + long[i + 1:]) for i in range(0, 400, 10)]
    texts = dict(enumerate([*odd_texts, " ".join(long), *near, *(prose(50 + i) for i in range(60))]))
    docs = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    prints = {i: fingerprint(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups(prints, links)


def test_very_long_words_and_gaps_are_part_of_a_shingle(prose):
    for text in ("x" * (1 << 20) + " " + prose(5, 9), "a b" + " " * (1 << 21) + "c d", "a" * (1 << 20) + " b", prose(8, 300_000)):
        assert simhash(text.encode()) % (1 << 64) == fingerprint(text)


def test_a_large_group_of_near_fingerprints_stays_connected(spark):
    draw, base = random.Random(5), 0x0123456789ABCDEF
    prints = {base}
    while len(prints) < 400:
        prints.add(draw.choice(sorted(prints)) ^ 1 << draw.randrange(63))
    rows = [(p, i) for i, p in enumerate(sorted(prints))]
    links = near_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"))
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_word_index_finds_what_starts_earlier():
    draw = random.Random(3)
    for _ in range(60):
        text = np.array([draw.randrange(draw.choice([2, 4, 9])) for _ in range(draw.randint(6, 90))])
        starts, seen, expected = np.arange(len(text) - 4), set(), []
        for i in starts:
            expected.append(tuple(text[i:i + 5]) in seen)
            seen.add(tuple(text[i:i + 5]))
        assert WordIndex(text, 5).earlier(starts, 5).tolist() == expected


def test_repeated_passages_equal_a_plain_search(spark, odd_texts, prose):
    shared = prose(900, 45)
    texts = [*odd_texts, f"{prose(11, 9)} {shared} {prose(12, 9)}", f"{shared} x {prose(13, 5)} {shared}",
             "round and " * 40, "a b c d e " * 9, prose(14, 20), prose(14, 20)]
    rows = drop_repeated_passages(spark.createDataFrame([*enumerate(texts), (None, shared)], "doc_id long, text string")).collect()
    found, seen = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in rows}, set()
    assert found.pop(None) == (shared, 45, 0)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            if (window := tuple(words[at:at + 20])) in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        assert found[i] == (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))


def test_a_common_phrase_is_spread_over_many_keys(spark, prose):
    phrase = min((prose(i, 5) for i in range(3000)), key=lambda p: int(stretches(word_hashes(p), 5)[0].view(np.uint64)[0]))
    texts = [f"{prose(5000 + i // 2, 25)} {phrase} {prose(7000 + i // 3, 25)}" for i in range(120)] + ["round and " * 40]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)

    def most_words(limit):
        found = keyed_stretches(docs, shard_words=limit).where("words IS NOT NULL")
        return found.groupBy("key").agg(F.sum(F.length("words") / 4).alias("n")).agg(F.max("n")).first()[0]

    assert most_words(1000) <= 1000 < most_words(1 << 20)

    def gone(shard_words):
        return {(r["doc_id"], i) for r in repeated_ranges(docs, shard_words=shard_words).collect() for i in range(r["start"], r["stop"])}

    expected, seen = set(), set()
    for doc, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 19):
            if (window := tuple(words[at:at + 20])) in seen:
                expected.update((doc, i) for i in range(at, at + 20))
            seen.add(window)
    assert gone(1000) == gone(1) == gone(1 << 20) == expected


def test_benchmark_passages_are_found_where_they_stand(spark, prose, odd_texts):
    item = prose(77, 30)
    part = " ".join(item.split()[5:20])
    docs = spark.createDataFrame([(1, f"Ünd {prose(1, 9)}, {part.upper()}!"), (2, prose(2)), (3, f"{prose(3, 900)} {part}"), (4, "What, now?"),
                                  *((10 + i, t) for i, t in enumerate(odd_texts))], "doc_id long, text string").withColumn("items", F.lit(0))
    benchmark = spark.createDataFrame([("b", item), ("a", item), ("c", "what now"), (None, None), ("a", item), (None, "")], "item_id string, text string")
    rows = {r["doc_id"]: r for r in find_benchmark_text(docs, benchmark).collect()}
    first = rows[1]
    assert (first["n_hit"], first["items"], first["contaminated"]) == (15, ["a", "b"], True)
    assert {f"Ünd {prose(1, 9)}, {part.upper()}!"[s["start"]:s["end"]] for s in first["spans"]} == {part.upper()}
    assert rows[2]["n_hit"] == 0 and not rows[3]["contaminated"] and rows[3]["n_hit"] == 15
    assert rows[4]["items"] == ["c"] and all(rows[10 + i]["n_hit"] == 0 for i in range(len(odd_texts)))


def test_a_benchmark_in_blocks_and_passes_finds_what_a_plain_search_does(spark, prose, odd_texts):
    items = [(f"i{i % 35}", prose(i, 8 + 3 * i)) for i in range(40)] + [("none", None), (None, prose(900, 20))]
    texts = [*odd_texts, *(f"{prose(500 + i, 30)} {' '.join(prose(i, 8 + 3 * i).split()[i // 2:i + 14])} {prose(i + 1, 9)}" for i in range(39))]

    def plain(text):
        words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
        for item, passage in items:
            own = (passage or "").split()
            size = min(13, len(own))
            windows = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        return len(words), len(hit), sorted(found - {None}), len(hit) > 0 and 20 * len(hit) >= len(words)

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain(t) for i, t in enumerate(texts)}
    assert sum(e[3] for e in expected.values()) > 20
    for sizes in ((10_000, 5), (300, 50), (300, 2)):
        rows = find_benchmark_text(docs, benchmark, 13, *sizes).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows} == expected


def test_secrets_are_found_by_the_model(spark):
    # tokens made up for the test
    value, *tokens = (f"{(i * 7919 + 7919) ** 11:x}" for i in range(61))
    texts = [f'some words token = "{tokens[i]}" and {i} more, call +1 (212) 555-{1000 + i}' for i in range(60)]
    texts += [f"my secret: {value}### ends", f"password={value[:20]}", "pages 12 and 345 of 1999"]
    found = {r["doc_id"]: [(s["kind"], s["exact"], r["text"][s["start"]:s["end"]]) for s in r["spans"]]
             for r in find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert all(found[i] == [("phone", True, f"+1 (212) 555-{1000 + i}"), ("secret", False, tokens[i])] for i in range(60))
    assert found[60] == [("secret", False, value)] and found[62] == []
    assert [k for k, *_ in found[61]] == ["secret"]


def test_personal_data(spark, odd_texts):
    # addresses and numbers made up for the test
    texts = [f"write to a{i}.b@mail{i}.example.com or call +1 (212) 555-{1000 + i} from 10.0.0.{i % 300} page {i}" for i in range(60)]
    texts += ["call (212) 555-1234 today", "card 4111 1111 1111 1111.", "room 12 of 40", "x@y @z.com 1.2.3.4.5"]
    docs = spark.createDataFrame([*enumerate(texts), *((100 + i, t) for i, t in enumerate(odd_texts))], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["exact"], (texts[r["doc_id"]] if r["doc_id"] < 100 else "")[s["start"]:s["end"]]) for s in r["spans"]]
             for r in find_personal_data(docs).collect()}
    assert found[7] == [("email", True, "a7.b@mail7.example.com"), ("ip", True, "10.0.0.7"), ("phone", True, "+1 (212) 555-1007")]
    assert found[60] == [("phone", False, "(212) 555-1234")]
    assert found[61] == [("card", True, "4111 1111 1111 1111")] and found[62] == []
    assert ("ip", True, "1.2.3.4") in found[63] and not any(found[100 + i] for i in range(len(odd_texts)))


def test_fixity_audit_finds_each_damaged_record(spark, prose):
    rows = [(i, f"http://x/{i}", prose(i, 40)) for i in range(300)] + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    bad = F.col("page_id").isin(7, 250)
    ours, theirs = (archive_records(p) for p in (pages, pages.withColumn("html", F.when(bad, F.reverse("html")).otherwise(F.col("html")))))
    assert {(r["page_id"], r["kind"]) for r in differing_records(ours, theirs).collect()} == {(7, "changed"), (250, "changed")}
    lost = differing_records(ours, theirs.where("page_id IS NULL OR page_id <> 12")).collect()
    assert {(r["page_id"], r["kind"]) for r in lost} == {(7, "changed"), (12, "missing"), (250, "changed")}
    assert differing_records(ours, ours).count() == 0


def test_lost_cut_and_added_records_are_one_row_each(spark, prose):
    rows = {i: prose(i, 40) for i in range(5000)}
    found = rows | {70: rows[70][:9], 9000: "new"}
    del found[3]
    sides = [spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in side.items()] + [(None, "u", "v"), (None, None, None)],
                                   "page_id long, url string, html string") for side in (rows, found)]
    got = differing_records(*map(archive_records, sides)).collect()
    assert sorted((r["page_id"], r["kind"]) for r in got) == [(3, "missing"), (70, "changed"), (9000, "extra")]
    assert differing_records(*(archive_records(s.limit(0)) for s in sides)).count() == 0


def test_long_runs_of_numbers_are_searched_in_little_memory():
    model = train([f"call +1 212 555 {1000 + i} now" for i in range(30)])
    run = " ".join(str(i) for i in range(20_000))
    tracemalloc.start()
    all_spans(run, model)
    assert tracemalloc.get_traced_memory()[1] < 20e6
    tracemalloc.stop()


def test_the_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    copies = docs.withColumns({"doc_id": F.col("doc_id") + 1_000_000, "kept": F.lit("clash"), "_row": F.lit(1)})
    both = docs.withColumns({"kept": F.lit(None).cast("string"), "_row": F.lit(0)}).unionByName(copies)
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, both, small_dir)
        assert after.columns == both.columns, name
        if name == "near-duplicates":
            assert after.where("doc_id >= 1000000").count() == 0
    assert corpus_pipeline.run(spark, small_dir).columns == docs.columns
