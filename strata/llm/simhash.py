"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

A fingerprint has 64 bits.  If two of them differ in at most b bits, at least 8 - b of their 8
bytes are equal in place.  The inverted index therefore lists every distinct fingerprint under
groups of byte positions, chosen so that any 8 - b equal bytes contain one of the groups.
Within a posting list, pairs are tallied for equal bytes, kept if they reach the guaranteed
count, and verified on their bits.

Exact copies share a fingerprint and enter the index once.  A posting list reports only which
fingerprints hang together, at most one link each, never all its pairs.  If a list is too long
to compare its members, they are linked through their neighbourhoods instead: two fingerprints
differ in at most b bits exactly if some value lies within b / 2 bits of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import read_table, stored, utf8
from strata.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Longer posting lists are linked through neighbourhoods.
MAX_COMPARED = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased text, as a signed 64-bit number.

    A bit is set if more than half of the shingles' hashes have it.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    count = max(1, len(words) - shingle_words + 1)
    pieces = zip(starts, ends[-count:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in pieces), np.uint64, count)
    set_in = np.zeros(64, np.int64)
    for at in range(0, count, 10_000):
        part = hashes[at : at + 10_000].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * set_in > count
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text, and the fingerprint ``fp`` of every document."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of_texts(utf8("text")).alias("fp"))


def index_positions(matches: int) -> list[tuple[int, ...]]:
    """Groups of byte positions such that any ``matches`` positions contain one of them."""
    size = min(3, matches)
    open_sets = set(combinations(range(8), matches))
    chosen = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda g: (sum(set(g) <= set(s) for s in open_sets), g))
        chosen.append(best)
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
    return chosen


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all items linked by the pairs (a, b) the same, smallest, label."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label != label[label]).any():
            label[:] = label[label]


def link_postings(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near values of each posting list; ``keys`` are sorted."""
    label, left, step = np.arange(len(keys)), np.arange(len(keys)), 0
    values = values.view(np.uint64)  # bit counts need unsigned numbers
    as_bytes = values.view(np.uint8).reshape(-1, 8)
    while True:
        step += 1
        left = left[left < len(keys) - step]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        apart = left[label[left] != label[left + step]]
        shared = (as_bytes[apart] == as_bytes[apart + step]).sum(axis=1)
        apart = apart[shared >= 8 - max_bits]
        near = apart[np.bitwise_count(values[apart] ^ values[apart + step]) <= max_bits]
        _join_labels(label, near, near + step)
    linked = np.flatnonzero(label != np.arange(len(keys)))
    return values[linked].view(np.int64), values[label[linked]].view(np.int64)


def near_links(values: DataFrame, max_bits: int = MAX_BITS, max_compared: int = MAX_COMPARED) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``max_bits`` of each other.

    ``values`` holds distinct fingerprints.  The links connect exactly what all pairs within
    the distance would connect.  ``max_bits`` must be even and less than 8.
    """
    groups = index_positions(8 - max_bits)

    def key(number: int, positions: tuple[int, ...]):
        parts = [F.shiftright("fp", 8 * p).bitwiseAND(255) for p in positions]
        return reduce(lambda x, y: F.shiftleft(x, 8).bitwiseOR(y), parts, F.lit(number).cast("long"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, long_key = pd.DataFrame({"key": [], "fp": []}, dtype="int64"), None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            tail = np.zeros(len(rows), bool) if batch is None else (rows["key"] == rows["key"].iloc[-1]).to_numpy()
            if tail.sum() > max_compared:
                long_key = rows["key"].iloc[-1]
            too_long = (rows["key"] == long_key).to_numpy() if long_key is not None else np.zeros(len(rows), bool)
            if too_long.any():
                yield pd.DataFrame({"a": rows["fp"][too_long], "b": None}).astype({"b": "Int64"})
            held, done = rows[tail & ~too_long], rows[~tail & ~too_long]
            a, b = link_postings(done["key"].to_numpy(), done["fp"].to_numpy(), max_bits)
            yield pd.DataFrame({"a": a, "b": b}).astype({"b": "Int64"})

    postings = values.select("fp", F.explode(F.array(*[key(n, g) for n, g in enumerate(groups)])).alias("key"))
    found = postings.repartition("key").sortWithinPartitions("key").select("key", "fp").mapInPandas(search, "a long, b long")
    found = stored(found.distinct(), "near-links")
    around = found.filter("b is null").select("a", F.col("a").alias("b"))
    bits = F.array(F.lit(0), *[F.lit(1 << n if n < 63 else -(1 << 63)) for n in range(64)]).cast("array<long>")
    for _ in range(max_bits // 2):
        around = around.withColumn("flip", F.explode(bits)).select("a", F.col("b").bitwiseXOR(F.col("flip")).alias("b"))
    return found.filter("b is not null").unionByName(around)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint ``fp`` and group of every document, one row each.

    Documents are in one group if a chain of fingerprints within ``max_bits`` connects them.
    ``component_id`` is the smallest ``doc_id`` of the group, ``root`` a number that names the
    group even if none of its documents has an id.  NULL and empty texts have fingerprint 0
    and group like others.  Rows with a repeated ``doc_id`` are documents of their own.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    linked = connected_components(near_links(values.select("fp"), max_bits))
    member = values.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
    member = member.select("fp", "lowest", F.coalesce("root", "fp").alias("root"))
    groups = member.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(stored(member.drop("lowest").join(groups, "root"), "fingerprint-groups"), "fp")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates.

    Documents without an id stay only if no other one of their group has an id.  Of rows that
    repeat both id and text, one stays.  All columns of ``docs`` are returned.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best")
    chosen = stored(groups.groupBy("root").agg(best).select("best.doc_id", "best.text_hash"), "kept-documents")
    # Keys without NULLs, so that the join and the removal of repeats share one shuffle of the texts.
    key = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), F.xxhash64("text").alias("text_hash"))
    chosen = chosen.select(key.alias("key"), "text_hash")
    return rows.join(chosen, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
