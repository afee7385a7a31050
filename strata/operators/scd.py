"""Slowly changing dimensions.

* Type 1 (``scd1_apply``): one row per natural key; a known key keeps its surrogate key and
  takes the new attributes, a new key gets the next free surrogate key, nothing is deleted.
* Type 2 (``scd2_history``): one row per version with a half-open validity interval
  ``[valid_from, valid_to)``; ``valid_to`` is NULL for the current version.  History is
  recomputed from the full change log of the affected keys, so late and replayed changes
  give the same result as an in-order load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.aggregates import latest_per_key, max_key
from strata.operators.keys import assign_surrogate_keys
from strata.operators.ranking import with_neighbour


def scd1_apply(
    dim: DataFrame | None,
    batch: DataFrame,
    key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    load_time: Column,
    load_time_col: str = "update_date",
) -> DataFrame:
    """New contents of a type 1 dimension after loading ``batch`` (one row per key).

    ``dim=None`` is a first load: keys run from 1 in ascending natural-key order.
    """
    attributes = list(attributes)
    columns = [key, *attributes, surrogate_key, load_time_col]
    incoming = batch.filter(F.col(key).isNotNull()).select(key, *attributes)
    if dim is None:
        keyed = assign_surrogate_keys(incoming, [key], 0, surrogate_key)
        return keyed.withColumn(load_time_col, load_time).select(*columns)
    known = incoming.join(dim.select(key, surrogate_key), key, "inner")
    new = incoming.join(dim.select(key), key, "left_anti")
    start = max_key(dim, surrogate_key)
    new_keyed = assign_surrogate_keys(new, [key], start, surrogate_key)
    changed = known.unionByName(new_keyed).withColumn(load_time_col, load_time)
    untouched = dim.join(incoming.select(key), key, "left_anti").select(*columns)
    return untouched.unionByName(changed.select(*columns))


def _all_equal_null_safe(cols: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def scd2_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    tiebreak: Sequence[str],
) -> DataFrame:
    """The one change that counts for each key and sequence value: the greatest by ``tiebreak``.

    Changes with a NULL key or sequence are rejected.  Columns without a part in the history
    are left out.
    """
    valid = changes.dropna(subset=[*keys, sequence])
    valid = valid.select(*keys, sequence, *tracked, *[c for c in tiebreak if c not in tracked])
    return latest_per_key(valid, [*keys, sequence], list(tiebreak))


def scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    tiebreak: Sequence[str],
) -> DataFrame:
    """Type 2 history from a keyed, sequenced change log.

    Changes with a NULL key or sequence are rejected.  Per key and sequence value one change
    is kept (greatest by ``tiebreak``, NULL lowest).  A change whose tracked attributes all
    equal the previous change's (NULL equal to NULL) starts no version.  Output: keys,
    tracked attributes, ``valid_from``, ``valid_to``, ``is_current``.
    """
    keys = list(keys)
    tracked = list(tracked)
    one = scd2_changes(changes, keys, sequence, tracked, tiebreak).select(*keys, sequence, *tracked)
    seq_order = [F.col(sequence).asc()]
    with_prev = with_neighbour(one, keys, seq_order, tracked, -1, "_prev_")
    starts = with_prev.filter(
        ~F.col("_has__prev_") | ~_all_equal_null_safe(tracked, "_prev_")
    ).select(*keys, sequence, *tracked)
    with_next = with_neighbour(starts, keys, seq_order, [sequence], 1, "_next_")
    return with_next.select(
        *keys,
        *tracked,
        F.col(sequence).alias("valid_from"),
        F.col(f"_next_{sequence}").alias("valid_to"),
        F.col(f"_next_{sequence}").isNull().alias("is_current"),
    )


def versions_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The version of each key valid at instant ``at``."""
    return history.filter(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_current"))
