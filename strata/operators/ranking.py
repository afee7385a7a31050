"""Positions, rankings and neighbour lookups that stay parallel when one group is huge.

``Window.partitionBy(year)`` sends a whole year to one task, and a window without a
partition sends the whole table to one task.  Here a group is never a unit of work:

1. ``sorted_positions`` range-partitions the rows on the full sort key (Spark samples the
   bounds, so a hot group is spread over many tasks), numbers each row inside its sorted
   partition with ``monotonically_increasing_id`` and adds the row counts of the earlier
   partitions.  The offset table has one row per partition, a proven bound, so it is
   broadcast.  The numbered rows are stored in the shared work folder first, so both passes
   see the same numbering even if an executor is lost, and each reads only its columns.
2. Group starts and tie starts are aggregates over those positions (partial aggregation
   before the shuffle), joined back on their keys; adaptive execution splits skewed keys.
3. Neighbours (previous / next row of the same key) are a join on position +- 1, which is
   unique and therefore never skewed.  Neighbours are as many as the rows, so they are shuffled
   and never collected for a broadcast.

``top_n_per_group`` is the exception: ``row_number() <= n`` over a window is planned with a
partial per-task limit before the shuffle, so only n rows per group and task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

_MID = "_strata_mid"
_PID = "_strata_pid"


def sorted_positions(df: DataFrame, order: Sequence[Column], name: str = "_pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    Rows equal under ``order`` get distinct, consecutive positions in arbitrary order.
    """
    tagged = stored(df.orderBy(*order).withColumn(_MID, F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col(_MID), 33)
    counts = tagged.groupBy(part.alias(_PID)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PID), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    joined = tagged.join(F.broadcast(offsets), part == offsets[_PID])
    index = F.col(_MID) - F.shiftleft(F.col(_PID), 33)
    return joined.withColumn(name, F.col("_before") + index + 1).drop(_MID, _PID, "_before")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_r_{k}"])
    joined = left.join(right, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def add_rankings(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    tie_cols: Sequence[str],
    tiebreak: Sequence[Column] = (),
    dense_name: str | None = "flag",
    rank_name: str | None = "rank_flag",
    row_name: str | None = "row_flag",
) -> DataFrame:
    """Add dense rank, rank and row number within groups, computed in one pass.

    ``order`` sorts rows inside a group and ``tie_cols`` are the columns it compares (rows
    equal on them are ties).  ``tiebreak`` orders ties for the row number.  NULL groups are
    one group.  All three results are INT.
    """
    group_cols = list(group_cols)
    tie_cols = list(tie_cols)
    group_order = [F.col(c).asc_nulls_first() for c in group_cols]
    pos = sorted_positions(df, group_order + list(order) + list(tiebreak), "_g")

    ties = pos.groupBy(*group_cols, *tie_cols).agg(F.min("_g").alias("_tie_first"))
    starts = ties.groupBy(*group_cols).agg(F.min("_tie_first").alias("_group_first"))
    ties = _null_safe_join(
        ties, starts.withColumnsRenamed({c: f"_r_{c}" for c in group_cols}), group_cols
    )
    if dense_name:
        # Tie starts increase with the ranking order inside a group, so the dense rank is the
        # position of the tie start among the group's tie starts.
        ties = sorted_positions(ties, [F.col("_tie_first").asc()], "_d")
        dense_first = ties.groupBy(*group_cols).agg(F.min("_d").alias("_d_first"))
        ties = _null_safe_join(
            ties, dense_first.withColumnsRenamed({c: f"_r_{c}" for c in group_cols}), group_cols
        )
        ties = ties.withColumn("_dense", F.col("_d") - F.col("_d_first") + 1)
    key_cols = group_cols + tie_cols
    right = ties.withColumnsRenamed({c: f"_r_{c}" for c in key_cols})
    out = _null_safe_join(pos, right, key_cols)
    cols = list(df.columns)
    extra = []
    if dense_name:
        extra.append(F.col("_dense").cast("int").alias(dense_name))
    if rank_name:
        extra.append((F.col("_tie_first") - F.col("_group_first") + 1).cast("int").alias(rank_name))
    if row_name:
        extra.append((F.col("_g") - F.col("_group_first") + 1).cast("int").alias(row_name))
    return out.select(*cols, *extra)


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    offset: int,
    prefix: str,
) -> DataFrame:
    """Add ``prefix + col`` from the row ``offset`` places away inside the same key.

    ``offset=-1`` is the previous row (lag), ``+1`` the next (lead); NULL at the edges.
    ``_has_<prefix>`` tells whether such a row exists.  Keys must not be NULL.
    """
    keys = list(keys)
    pos = sorted_positions(df, [F.col(k).asc() for k in keys] + list(order), "_g")
    other = pos.select(
        (F.col("_g") - F.lit(offset)).alias("_g"),
        *[F.col(k).alias(f"_n_{k}") for k in keys],
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    joined = pos.join(other.hint("merge"), "_g", "left")
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k) == F.col(f"_n_{k}"))
    same = F.coalesce(same, F.lit(False))
    out = joined.withColumns(
        {f"{prefix}{c}": F.when(same, F.col(f"{prefix}{c}")) for c in cols}
    ).withColumn(f"_has_{prefix}", same)
    return out.drop("_g", *[f"_n_{k}" for k in keys])


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (which must be total), numbered 1..n."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.filter(F.col(name) <= n)
