"""Compare tables by fingerprints that do not depend on the order of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row, which also tell which columns are NULL."""
    nulls = F.array(*[F.col(name).isNull() for name in columns])
    return [F.xxhash64(F.lit(seed), *columns, nulls) for seed in (1, 2)]


def compare_by_group(sides: dict[str, DataFrame], group: str, expected: str, actual: str) -> DataFrame:
    """Count the rows of each group in every table, and tell whether two of the tables agree.

    The result has ``group``, ``<name>_rows`` for each name in ``sides``, and ``unchanged``: whether
    ``actual`` holds exactly the rows of ``expected``, each as often.  Those two have the same columns.

    Hashes of expected rows are added and those of actual rows subtracted, so every table is read
    once and only one row for each task and group is shuffled.
    """
    tagged = None
    for name, rows in sides.items():
        sign = {expected: 1, actual: -1}.get(name, 0)
        signed = [(h.cast("decimal(38,0)") * sign).cast("decimal(38,0)") for h in row_hashes(sorted(sides[actual].columns))] if sign else [F.lit(0).cast("decimal(38,0)")] * 2
        part = rows.select(F.col(group), F.lit(name).alias("_side"), signed[0].alias("_a"), signed[1].alias("_b"))
        tagged = part if tagged is None else tagged.unionAll(part)
    counts = [F.count_if(F.col("_side") == name).alias(f"{name}_rows") for name in sides]
    found = tagged.groupBy(group).agg(*counts, F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    same = (F.col(f"{expected}_rows") == F.col(f"{actual}_rows")) & (F.col("_a") == 0) & (F.col("_b") == 0)
    return found.select(group, *[f"{name}_rows" for name in sides if name != expected], same.alias("unchanged"))
