"""Sharding by a k-d tree over document metadata.

The tree starts with all documents in one node.  Each node that should fill more than one
shard is split along its widest metadata dimension, at the value that divides its bytes in
proportion to the shards on either side: the weighted median if both get as many.  So every
shard holds documents with similar metadata, and all shards have nearly equal sizes.

All nodes of a level are split at once.  The weighted median is found digit by digit: bytes
are summed by node and by the next 16 bits of the split key, and the search goes on inside
the digit where the sum passes the target.  No step sorts or gathers the rows of a node.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored, text_bytes
from strata.operators.ranking import sorted_positions

SHARDS = 8
SPAN = (1 << 31) - 1
DIGIT_BITS = 16
SEED = 23


def metadata_codes(docs: DataFrame, dimensions: Mapping[str, str]) -> Column:
    """One code from 0 to ``SPAN`` for each dimension, as an array.

    ``dimensions`` names columns as ``number`` (scaled between the smallest and largest value)
    or ``label`` (equal labels get one code, spread evenly).  NULL is 0.
    """
    numbers = [name for name, kind in dimensions.items() if kind == "number"]
    codes = {name: F.pmod(F.xxhash64(name), F.lit(SPAN)) for name, kind in dimensions.items() if kind != "number"}
    if numbers:
        ends = docs.agg(*[f(F.col(n).cast("double")).alias(f"{n}{k}") for n in numbers for k, f in enumerate((F.min, F.max))]).first()
        for name in numbers:
            low, high = ends[f"{name}0"] or 0.0, ends[f"{name}1"] or 0.0
            codes[name] = F.floor((F.col(name).cast("double") - low) / max(high - low, 1e-9) * SPAN)
    return F.array(*[F.coalesce(F.when(F.col(n).isNotNull(), codes[n]), F.lit(0)).cast("long") for n in dimensions])


def _split_key() -> Column:
    """The row's code in the node's dimension, then its tie-break."""
    return F.shiftleft(F.element_at("codes", F.col("dimension")), 32).bitwiseOR(F.col("tie"))


def _find_splits(rows: DataFrame, nodes: DataFrame, dimensions: int) -> DataFrame:
    """Dimension and last key of the left side for each node that makes several shards."""
    lows = [F.min(F.get("codes", F.lit(d))) for d in range(dimensions)]
    highs = [F.max(F.get("codes", F.lit(d))) for d in range(dimensions)]
    spans = rows.groupBy("node").agg(F.array(*[h - low for h, low in zip(highs, lows)]).alias("spans"), F.sum("size").alias("bytes"))
    left = F.floor(F.col("shards") / 2)
    search = spans.join(nodes.filter("shards > 1"), "node").select(
        "node",
        F.array_position("spans", F.array_max("spans")).cast("int").alias("dimension"),
        (F.col("bytes") * left / F.col("shards")).alias("wanted"),
        F.lit(0).cast("long").alias("prefix"),
    )
    search = stored(search, "shard-splits")
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        inside = rows.join(search, "node")
        key = _split_key()
        if shift + DIGIT_BITS < 64:
            inside = inside.filter(F.shiftright(key, shift + DIGIT_BITS) == F.col("prefix"))
        digits = inside.groupBy("node", F.shiftright(key, shift).alias("digit")).agg(F.sum("size").alias("bytes"))
        order = Window.partitionBy("node").orderBy("digit")
        passed = digits.withColumn("until", F.sum("bytes").over(order)).join(search, "node")
        reached = passed.filter(F.col("until") >= F.col("wanted")).groupBy("node")
        here = reached.agg(F.min_by(F.struct("digit", "until", "bytes"), "digit").alias("at"))
        search = search.join(here, "node").select(
            "node",
            "dimension",
            (F.col("wanted") - F.col("at.until") + F.col("at.bytes")).alias("wanted"),
            F.col("at.digit").alias("prefix"),
        )
        search = stored(search, "shard-splits")
    return search.select("node", "dimension", F.col("prefix").alias("cut"))


def _descend(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Move every row of a split node to one of its two children."""
    moved = rows.join(splits, "node", "left")
    child = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + F.when(_split_key() > F.col("cut"), 1).otherwise(0))
    return moved.withColumn("node", child).drop("dimension", "cut")


def assign_shards(
    docs: DataFrame,
    dimensions: Mapping[str, str],
    size: Column,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add the column ``shard``, from 0, to every row.

    Give the number of ``shards``, the ``target_bytes`` that a shard should hold at most, or both:
    then there are more shards if that many would be larger.  ``size`` must be positive.  Ties are broken by ``doc_id`` and then by seeded random numbers, so a
    row that is repeated many times is spread over shards too.  A column named ``shard`` is
    replaced.
    """
    by_id = F.pmod(F.xxhash64("doc_id", size, *dimensions), F.lit(1 << 20))
    tie = F.shiftleft(by_id, 12).bitwiseOR(F.floor(F.rand(SEED) * (1 << 12)))
    routed = docs.select(
        F.struct(*[name for name in docs.columns if name != "shard"]).alias("row"),
        metadata_codes(docs, dimensions).alias("codes"),
        tie.alias("tie"),
        size.alias("size"),
        F.lit(1).cast("long").alias("node"),
    )
    rows = stored(routed.drop("row"), "shard-rows")
    if target_bytes is not None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(shards or 1, -(-total // target_bytes))
    nodes = docs.sparkSession.range(1).select(F.lit(1).cast("long").alias("node"), F.lit(0).alias("first"), F.lit(shards).alias("shards"))
    while nodes.agg(F.max("shards")).first()[0] > 1:
        splits = _find_splits(rows, nodes, len(dimensions))
        rows, routed = stored(_descend(rows, splits), "shard-rows"), _descend(routed, splits)
        several, half = F.col("shards") > 1, F.floor(F.col("shards") / 2).cast("int")
        node, first = F.col("node"), F.col("first")
        rest = F.col("shards") - half
        left = nodes.filter(several).select((2 * node).alias("node"), "first", half.alias("shards"))
        right = nodes.filter(several).select((2 * node + 1).alias("node"), (first + half).alias("first"), rest.alias("shards"))
        nodes = stored(nodes.filter(~several).unionAll(left).unionAll(right), "shard-nodes")
    leaves = nodes.select("node", F.col("first").alias("shard"))
    return routed.join(leaves, "node", "left").select("row.*", "shard")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0 in order of ``doc_id``."""
    placed = sorted_positions(rows, [F.col("shard"), F.col("doc_id")], "_position")
    starts = stored(placed.groupBy("shard").agg(F.min("_position").alias("_start")), "shard-starts")
    return placed.join(starts, "shard").withColumn("slot", F.col("_position") - F.col("_start")).drop("_position", "_start")


#: Metadata of documents that the tree may split by.
DOCUMENT_METADATA = {"source": "label", "lang": "label", "n_chars": "number"}


def shard_documents(docs: DataFrame, shards: int = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """Documents with the shard that each belongs to; a text's size is its bytes plus 1."""
    return assign_shards(docs, DOCUMENT_METADATA, text_bytes("text") + 1, shards, target_bytes)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the shards: size, checksum, shard and place of every document.

    The shards follow the law ``bytes``: their sizes are nearly equal.
    """
    docs = read_table(spark, folder, "documents")
    size, checksum = text_bytes("text") + 1, F.crc32(F.coalesce("text", F.lit("")))
    sized = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), *DOCUMENT_METADATA)
    placed = number_slots(assign_shards(sized, DOCUMENT_METADATA, F.col("size"), SHARDS).drop(*DOCUMENT_METADATA))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
