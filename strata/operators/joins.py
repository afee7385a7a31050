"""Key lookups between incoming rows and dimensions.

No join here forces a broadcast: dimensions grow with the data, so Spark picks the
strategy from their measured size (broadcast below ``spark.sql.autoBroadcastJoinThreshold``,
otherwise a shuffle join), and adaptive execution splits skewed key partitions such as a
reseller account that places a tenth of all orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def join_new_rows(
    src: DataFrame, dim: DataFrame, keys: str | Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Incoming rows whose key the dimension does not hold (an anti join, not outer + filter)."""
    keys = _keys(keys)
    d = dim.select(*keys)
    if null_safe:
        return src.join(d, null_safe_condition(src, d, keys), "left_anti")
    return src.join(d, keys, "left_anti")


def join_existing_rows(
    src: DataFrame, dim: DataFrame, keys: str | Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Incoming rows whose key the dimension holds, with the dimension columns ``carry``."""
    keys = _keys(keys)
    return src.join(dim.select(*keys, *carry), keys, "inner")


@dataclass(frozen=True)
class KeyLookup:
    """Replace a natural key by a dimension key.

    ``dim`` must hold at most one row per ``natural_key`` value (pass current versions or a
    distinct key list for a type 2 dimension), so a lookup never multiplies fact rows.
    """

    dim: DataFrame
    natural_key: str
    dim_key: str
    output: str


def join_resolve_keys(fact: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Swap natural keys for dimension keys with left joins; unmatched rows keep NULL keys.

    The natural keys stay on the row, beside the dimension keys.
    """
    out = fact
    for lk in lookups:
        side = lk.dim.select(
            F.col(lk.natural_key).alias(lk.natural_key), F.col(lk.dim_key).alias(lk.output)
        )
        out = out.join(side, lk.natural_key, "left")
    return out
