"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the number of times its text should appear on average so that it
makes up its target share of the mix.  Every document is repeated a Poisson number of times
with that mean: a hash of the document picks a point between 0 and 1, and the Poisson
distribution is inverted there.  The same document always gets the same count.  The copies are
then shuffled globally by a hash of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from strata.llm.common import read_table, stored, text_bytes

SEED = 17


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """P(count <= k) for k = 0, 1, ... until it is 1 in double precision."""

    def steps(rate: float) -> np.ndarray:
        last = int(rate + 12 * np.sqrt(rate) + 40)
        logs = np.concatenate([[0.0], np.log(rate / np.arange(1, last + 1)).cumsum()]) if rate > 0 else np.zeros(1)
        return np.exp(logs - rate).cumsum()

    return rates.map(steps)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, target_bytes: int | None = None) -> DataFrame:
    """``source`` and the mean number of times each of its documents should appear.

    ``weights`` has ``source`` and ``weight``; weights need not add up to 1, and sources it
    does not list get 0.  Without it all sources weigh the same.  The mix has ``target_bytes``
    of text, by default as much as ``docs``.  A NULL source is a source like others.
    """
    sizes = docs.groupBy("source").agg(F.sum(text_bytes("text") + 1).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = weights.groupBy(F.col("source").alias("_named")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named").fillna(0.0, "weight")
    weighted = stored(weighted, "source-sizes")
    all_bytes, all_weight = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    scale = (target_bytes or all_bytes or 0) / (all_weight or 1.0)
    return weighted.select("source", (F.col("weight") * scale / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, target_bytes: int | None = None, seed: int = SEED) -> DataFrame:
    """Repeat documents to reach the target weights, in random order.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are returned.  Rows that
    repeat id and text get the same count each.  A NULL text counts as an empty one.
    """
    rates = repetition_rates(docs, weights, target_bytes)
    rates = stored(rates.select("source", poisson_steps("rate").alias("steps")), "source-rates")
    rows = docs.select(F.struct("*").alias("row"))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11) * 2.0**-53
    joined = rows.withColumn("point", point).join(rates, F.col("row.source").eqNullSafe(F.col("source")))
    count = F.size(F.filter("steps", lambda step: step <= F.col("point")))
    repeated = joined.select("row", count.alias("count")).filter("count > 0")
    copies = repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    keyed = copies.select("row", F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy").alias("place"))
    return keyed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that every source has the same share of the text."""
    return mix_sources(read_table(spark, folder, "documents"))
