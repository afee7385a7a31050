"""Surrogate keys: consecutive, deterministic and independent of partitioning.

A new row's key is ``start + its 1-based position in ascending natural-key order``.  The
position comes from a range-partitioned sort plus per-partition offsets, never from a
window without a partition (which would put the whole table in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import sorted_positions


def assign_surrogate_keys(
    df: DataFrame, natural_keys: Sequence[str], start: int | Column, name: str
) -> DataFrame:
    """Add ``name`` = start + position in ascending (binary) natural-key order.

    Natural keys must be unique in ``df``.
    """
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    order = [F.col(k).asc_nulls_first() for k in natural_keys]
    pos = sorted_positions(df, order, "_key_pos")
    return pos.withColumn(name, (start_col + F.col("_key_pos")).cast("bigint")).drop("_key_pos")
