"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are fitted, one to target text and one to the raw
corpus.  A document's log importance weight is the log ratio of its probabilities under the
two.  Adding Gumbel noise to the log weights and keeping the k largest sums draws k documents
without replacement, in proportion to their weights.

The noise comes from a hash of the document, so the same corpus always gives the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.llm.common import read_table, stored, utf8
from strata.llm.quality_ratio import WordCodes, text_buckets, train_log_ratios, with_trust
from strata.operators.ranking import sorted_positions

SEED = 29


def log_weight(spark: SparkSession, text: str | Column, ratios: np.ndarray) -> Column:
    """Log ratio of each text's probabilities under the two models; 0 without words."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf(DoubleType())
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordCodes()
        for texts in batches:
            yield pd.Series([float(shared.value[text_buckets(text, known)].sum()) for text in texts], dtype="float64")

    return weights(utf8(text))


def gumbel_noise(seed: int, *columns: str) -> Column:
    """Standard Gumbel noise from a hash of the columns."""
    point = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) * 2.0**-53
    return -F.log(-F.log(point))


def resample(docs: DataFrame, ratios: np.ndarray, count: int, seed: int = SEED) -> DataFrame:
    """``doc_id`` and ``log_weight`` of ``count`` documents drawn by their importance.

    If there are fewer documents, all are drawn.  Rows that repeat id and text get the same
    weight and noise, and stand next to each other in the order.
    """
    weight = log_weight(docs.sparkSession, "text", ratios).alias("log_weight")
    weighted = stored(docs.select("doc_id", weight, gumbel_noise(seed, "doc_id", "text").alias("noise")), "importance-weights")
    ordered = sorted_positions(weighted, [(F.col("log_weight") + F.col("noise")).desc(), F.col("doc_id")], "place")
    return ordered.filter(F.col("place") <= count).select("doc_id", "log_weight")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """As large a part of all documents as the labels call good, drawn towards good text."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.agg(F.avg(F.when(F.expr("quality = 1 and toxic = 0"), 1.0).otherwise(0.0))).first()[0]
    count = round(docs.count() * (1.0 if good is None else good))
    return resample(docs, train_log_ratios(with_trust(docs, labels)), count)
