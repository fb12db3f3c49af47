"""Quality rules: text statistics and a likelihood ratio of hashed n-grams.

Two multinomials over hashed tokens and token pairs are counted, one over trusted
documents and one over the whole corpus.  A document's score is the mean log
ratio of the two over its n-grams, so its length does not matter, and every
document is judged against one threshold that the labelled rows fix.

A few insults hardly move a mean over a whole text.  So the tokens that mark toxic
documents are found by a likelihood ratio of their own, between toxic and other labelled
documents, and a document with too large a share of them is dropped as well.

Only built-in functions run on the rows.  The model is one number per hash
bucket.  As a language's different words do, the buckets grow with the square
root of the text, so that a larger corpus does not blur the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed, once, read_table, words

#: Hash buckets of the n-gram counts, at least.
BUCKETS = 10_000
#: Labelled documents read for the trusted counts and the threshold, at most: those of
#: lowest id hash.  The corpus counts cover every document.
MAX_LABELLED = 20_000
#: Fewest words of a kept document, and the largest share of words in repeated windows, in percent.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: How much worse it is to drop a share of good documents than to keep that share of bad ones.
DROP_COST = 20.0
#: Without bad labels to fit against, the threshold is this quantile of the trusted scores.
TRUSTED_QUANTILE = 0.005
#: A token marks toxic documents if this many times as many of them bring it as others would let
#: expect, with so many documents added to both sides, so that a few chance finds do not count.
TOXIC_RATIO, TOXIC_PRIOR = 2.7, 5


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) and the struct column ``stats``, all counts BIGINT:

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal
    an earlier line; ``n_repeat_words``, the words in three-word windows found
    twice or more in the text.  A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(3))))
    counts = F.struct(
        F.size("_words").alias("n_words"),
        F.length(F.concat_ws("", "_words")).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
    )
    # sorted by hash, equal windows stand side by side; only texts that repeat a window are sorted
    ranked = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    repeated = F.filter("_ranked", lambda x, k: (
        x["h"].eqNullSafe(F.get("_ranked", k - 1)["h"]) | x["h"].eqNullSafe(F.get("_ranked", k + 1)["h"])))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    parts = once(docs, _words=words(F.col("text")), _lines=lines)
    counted = once(parts, _counts=counts, _hashes=hashes).drop("_words", "_lines")
    ranks = once(counted, _ranked=ranked).drop("_hashes")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines")
    return once(ranks, stats=F.struct(
        *(F.col("_counts")[n].cast("bigint").alias(n) for n in names),
        F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )).drop("_counts", "_ranked")


def tokens(text: Column) -> Column:
    """The lower-cased tokens of a text, in order: runs of letters and digits, and runs of
    other visible characters, so that marks glued to a word count on their own."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def _following(name: str) -> Column:
    """The token after each one of the array ``name``, but for the last."""
    return F.slice(name, F.lit(2), F.size(name))


def _bucket(buckets: int, *ngram: Column) -> Column:
    """The hash bucket of a token or a token pair.  The last token, which
    nothing follows, counts as a single one again."""
    return F.pmod(F.xxhash64(*ngram), F.lit(buckets)).cast("int")


def bucket_count(docs: DataFrame) -> int:
    """The hash buckets for a corpus: the root of its characters, or :data:`BUCKETS` if that is more."""
    return max(BUCKETS, math.isqrt(docs.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per hash bucket, the log of its share in ``trusted`` over its share in ``docs``
    (both with ``text``), each count raised by one so that none is zero."""

    def shares(rows: DataFrame) -> list[float]:
        pairs = (once(rows.select("text"), _tokens=tokens(F.col("text")))
                 .select(F.inline(F.arrays_zip(F.col("_tokens").alias("a"), _following("_tokens").alias("b")))))
        a, b = F.col("a"), F.col("b")
        counted = (pairs.select(F.explode(F.array(_bucket(buckets, a), _bucket(buckets, a, b))).alias("bucket"))
                   .groupBy("bucket").count().collect())
        counts = [1] * buckets
        for bucket, count in counted:
            counts[bucket] += count
        total = sum(counts)
        return [c / total for c in counts]

    return [math.log(t / r) for t, r in zip(shares(trusted), shares(docs), strict=True)]


def toxic_tokens(labelled: DataFrame) -> list[str]:
    """The tokens that mark toxic documents, from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    A document counts for a token if it is the first with the token before some other one.
    So neither copies nor one long text that repeats a word make that word a mark.
    """
    rows = once(labelled.where("toxic IN (0, 1)").select("doc_id", "toxic", "text"), _tokens=tokens(F.col("text")))
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return []
    pairs = rows.select("doc_id", "toxic", F.inline(F.arrays_zip(F.col("_tokens").alias("a"), _following("_tokens").alias("b"))))
    brought = (pairs.groupBy("toxic", "a", "b").agg(F.min("doc_id").alias("doc_id"))
               .select("toxic", "a", "doc_id").distinct()
               .groupBy("a").agg(F.count_if(F.col("toxic") == 1).alias("found"), F.count_if(F.col("toxic") == 0).alias("others")))
    expected = F.col("others") * (size[1] / size[0])
    marks = brought.where(F.col("found") + TOXIC_PRIOR > TOXIC_RATIO * (expected + TOXIC_PRIOR))
    return sorted(r["a"] for r in marks.select("a").collect())


def with_score(docs: DataFrame, ratios: list[float], text: Column | None = None, marks: list[str] = ()) -> DataFrame:
    """``docs`` and two columns about ``text`` (else the column of that name), NULL without any tokens:
    ``score``, the mean of ``ratios`` over its tokens and token pairs, and ``toxicity``, the share of
    ``marks`` among its tokens."""
    model = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")

    def ratio(*ngram: Column) -> Column:
        return F.get(model, _bucket(len(ratios), *ngram))

    single = F.aggregate("_tokens", F.lit(0.0), lambda s, a: s + ratio(a))
    paired = F.zip_with("_tokens", _following("_tokens"), lambda a, b: ratio(a, b))
    pairs = F.aggregate(paired, F.lit(0.0), lambda s, r: s + r)
    found = once(docs, _tokens=tokens(F.col("text") if text is None else text))
    marked = F.size(F.filter("_tokens", lambda t: t.isin(*marks))) if marks else F.when(F.size("_tokens") >= 0, 0)
    return once(found, score=F.try_divide(single + pairs, 2 * F.size("_tokens")),
                toxicity=F.try_divide(marked, F.size("_tokens"))).drop("_tokens")


def fit_threshold(scored: DataFrame) -> float | None:
    """The score below which documents are dropped, from rows of ``score`` and ``good`` (0 or 1);
    none if every cut costs more than it gains.

    It lies where the share of bad rows below, less :data:`DROP_COST` times the
    share of good rows below, is greatest.  In the gap between two scores it
    stays near the lower one: the good rows were counted as trusted, so other
    good documents score a little lower than they do.
    """
    in_order = W.orderBy("score")
    everything = W.partitionBy()
    return (
        scored.where(F.col("score").isNotNull()).groupBy("score")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .select(
            "score", F.lead("score").over(in_order).alias("next"),
            (F.try_divide(F.sum("bad").over(in_order), F.sum("bad").over(everything))
             - DROP_COST * F.try_divide(F.sum("good").over(in_order), F.sum("good").over(everything))).alias("gain"))
        .where("next IS NOT NULL AND gain > 0")
        .agg(F.max_by(F.col("score") + (F.col("next") - F.col("score")) / 4, F.struct("gain", "score"))).first()[0]
    )


def judge_quality(docs: DataFrame, labels: DataFrame, buckets: int | None = None,
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with the columns ``stats`` (a struct), ``base_failed``, ``score``, ``toxicity`` and
    ``kept``, which replace any of these names.  Documents that fail the base rules are not scored.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality``
    (1 good, 0 bad) and, if known, ``toxic`` (1 or 0).  Toxic documents are bad
    whatever their quality.  Rows without an id or a label do not take part in the
    fit.  A NULL or empty text fails the base rules.  Without labels the score
    keeps every document that passes the base rules.  ``buckets`` follows the corpus
    unless it is given.
    """
    docs = docs.drop("stats", "base_failed", "score", "toxicity", "kept")
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("int"))
    good = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality"))
    sample = (labels.withColumn("good", good).where("doc_id IS NOT NULL AND good IN (0, 1)")
              .groupBy("doc_id").agg(F.min("good").alias("good"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = checkpointed(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    ratios = fit_log_ratios(docs, labelled.where("good = 1"), buckets or bucket_count(docs))
    marks = toxic_tokens(labelled)
    scored = checkpointed(with_score(labelled, ratios, marks=marks).select("score", "toxicity", "good", "toxic"))
    lowest = fit_threshold(scored)
    if lowest is None:
        lowest = scored.where("good = 1").agg(F.percentile("score", F.lit(TRUSTED_QUANTILE))).first()[0]
    mildest = fit_threshold(scored.where("toxic IN (0, 1)").select(
        (-F.col("toxicity")).alias("score"), (1 - F.col("toxic")).alias("good"))) if marks else None
    stats = F.col("stats")
    failed = ((stats["n_words"] < MIN_WORDS)
              | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]))
    judged = once(text_statistics(docs), base_failed=failed)
    fine = F.col("score") >= (-math.inf if lowest is None else lowest)
    if mildest is not None:
        fine &= -F.col("toxicity") >= mildest
    return (with_score(judged, ratios, F.when(~F.col("base_failed"), F.col("text")), marks)
            .withColumn("kept", F.coalesce(fine, F.lit(False))))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "stats.*", "base_failed", "kept")
