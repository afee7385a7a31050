"""Aggregations: group counts, key maxima and keep-the-latest-row deduplication.

Deduplication is an aggregate (``max`` of a struct whose leading fields are the ordering
columns), not a window: the partial aggregate collapses a hot key inside each map task
before the shuffle, so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_non_null_by(df: DataFrame, group: str, col: str, alias: str) -> DataFrame:
    """Rows per group whose ``col`` is not NULL (not a distinct count); NULL is a group."""
    return df.groupBy(group).agg(F.count(col).alias(alias))


def max_key(df: DataFrame, col: str) -> int:
    """Greatest value of a surrogate key column; 0 for an empty table."""
    return int(df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).first()["m"])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per key: the greatest by ``order`` (each column descending, NULL lowest).

    Remaining columns break any further tie, so the survivor is deterministic; rows equal
    in every column are identical.  NULL keys form their own group unless dropped.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.filter(F.col(k).isNotNull())
    best = src.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key combination (NULL equal to NULL), the latest by ``order``."""
    return latest_per_key(df, keys, order)
