"""Keyed upserts on immutable files: the result is the source plus unmatched target rows.

Parquet has no MERGE, so an upsert computes the new table contents and the caller
publishes them to a new folder (see ``strata.sources.tables.publish``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import null_safe_condition


class DuplicateSourceKeys(ValueError):
    """The upsert source holds two rows for one key, so the result would be ambiguous."""


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"upsert source has several rows for key {dup[0].asDict()}")


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
    check_source: bool = True,
) -> DataFrame:
    """Replace matched target rows by source rows, insert the rest, delete nothing.

    With ``null_safe`` a NULL key matches a NULL key, so replaying a source changes nothing.
    With plain equality, rows with a NULL key never match and are inserted again.
    """
    keys = list(keys)
    if check_source:
        check_unique_keys(source, keys)
    src_keys = source.select(*keys)
    if null_safe:
        kept = target.join(src_keys, null_safe_condition(target, src_keys, keys), "left_anti")
    else:
        kept = target.join(src_keys, keys, "left_anti")
    # A source with new columns (a grown schema) widens the table; older rows read NULL.
    columns = list(source.columns) + [c for c in target.columns if c not in source.columns]
    return kept.unionByName(source, allowMissingColumns=True).select(*columns)
