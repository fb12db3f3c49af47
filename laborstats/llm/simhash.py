"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  If two differ in at most three, then one of their
halves differs in at most one.  So each half goes into a hash table, and it is
looked up with every half in a Hamming ball of radius one around it; whole
fingerprints are compared only where such a look-up meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstats.llm.common import checkpointed, read_table
from laborstats.llm.components import connected_components

#: Words of a shingle, and the most bits in which linked fingerprints differ.
SHINGLE, MAX_BITS = 3, 3
#: Groups of more fingerprints than this are searched one fingerprint at a time.
_SMALL = 32

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACES = b" \t\n\x0b\x0c\r"


def word_runs(text: bytes, overlap: int, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size; each list starts with the
    last ``overlap`` words of the one before."""
    at, held = 0, []
    while at < len(text):
        end = at + piece
        while end < len(text) and text[end] not in _SPACES:
            end += 1
        run = held + text[at:end].split()
        yield run
        held = run[-overlap:] if overlap else []
        at = end


def simhash(text: bytes | None, size: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of a text: a bit is set if more than half of its
    shingles' hashes set it.  A text shorter than a shingle is one; one without words gives 0."""
    n, ones, held = 0, np.zeros(64, np.int64), []
    lowered = (text or b"").translate(_LOWER)
    for found in chain(word_runs(lowered, 0), [None]):
        run = held + (found or [])
        if len(run) < size and (found is not None or n or not run):
            held = run  # wait for more words; only a text that ends without a shingle is one itself
            continue
        joined = b" ".join(run)
        ends = [0, *accumulate(len(w) + 1 for w in run)]
        hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(ends, ends[min(size, len(run)):])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
        held = run[len(run) - size + 1:]
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` with the BIGINT ``fingerprint`` of ``text``; 0 for a text without words."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), size) for t in texts], pa.int64())

    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("binary")))


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links a-b, with the smallest node that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        for side in (x, y):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _spread(prints: np.ndarray, nodes: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is near within one large group: from each fingerprint to those
    near it that nothing has reached yet.  Their number is below the group's size."""
    left = np.arange(len(prints))
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        here = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[here]) <= bits
        if near.any():
            found = left[near]
            yield np.full(len(found), nodes[here]), nodes[found]
            reached.extend(found.tolist())
            left = left[~near]


def _near_in_groups(key: np.ndarray, prints: np.ndarray, nodes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Links between near fingerprints of equal key, reduced to one for each node."""
    prints = prints.view(np.uint64)  # bits are counted without a sign
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[start, len(key)])
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    several = np.repeat((sizes > 1) & (sizes <= _SMALL), sizes)
    k, p, n = key[several], prints[several], nodes[several]
    for step in range(1, min(_SMALL, len(k))):
        near = (k[step:] == k[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= bits)
        a.append(n[:-step][near])
        b.append(n[step:][near])
    for i in np.flatnonzero(sizes > _SMALL):
        own = slice(start[i], start[i] + sizes[i])
        for x, y in _spread(prints[own], nodes[own], bits):
            a.append(x)
            b.append(y)
    found, root = _roots(np.concatenate(a), np.concatenate(b))
    apart = found != root
    return pa.RecordBatch.from_arrays([pa.array(found[apart]), pa.array(root[apart])], ["a", "b"])


def near_fingerprints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``bits`` (3 at most) of each other.

    ``prints`` has distinct ``fingerprint`` values, each with its ``node``.
    Pairs are not listed one by one: within what a task reads, each node is
    linked to the smallest node that it reaches.
    """
    if bits > 3:
        raise ValueError("halves within one bit find fingerprints within three bits only")
    value = F.col("fingerprint")
    halves = F.array(F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF)))
    # Of two halves that differ in one bit, one turns into the other when its bit is cleared.
    balls = F.flatten(F.transform(halves, lambda half, table: F.transform(
        F.filter(F.array(*(F.lit(1 << i) for i in range(32)), F.lit(0)),
                 lambda bit: (bit == 0) | (half.bitwiseAND(bit) != 0)),
        lambda bit: (half - bit).bitwiseXOR(F.when(table == 1, F.lit(1 << 32)).otherwise(F.lit(0))))))
    probes = prints.select(F.explode_outer(balls).alias("key"), "fingerprint", "node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            rows = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            held = [x[whole:] for x in rows]  # the last group may go on in the next batch
            if whole:
                yield _near_in_groups(*(x[:whole] for x in rows), bits)
        if held and len(held[0]):
            yield _near_in_groups(*held, bits)

    return (probes.repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the smallest
    id of the documents it is linked to, directly or through others.

    Documents with equal fingerprints are searched as one.  A NULL or empty
    text has fingerprint 0.  Rows without an id are left out.
    """
    marked = checkpointed(with_fingerprints(
        docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), size)
        .select("doc_id", "fingerprint"))
    prints = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    linked = connected_components(near_fingerprints(prints, bits)).withColumnRenamed("node", "_node")
    found = (prints.join(linked, prints["node"] == linked["_node"], "left")
             .select(F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id")))
    return (marked.join(found, marked["fingerprint"] == found["_print"])
            .select("doc_id", "fingerprint", "component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits, and its component."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
