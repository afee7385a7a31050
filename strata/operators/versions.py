"""Look up the version of a dimension row that was valid when something happened."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def join_valid_version(
    rows: DataFrame, history: DataFrame, key: str, at: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Add attributes of the version of ``key`` that was valid at the time ``at``.

    ``history`` has at most one version per key and instant, with ``valid_from`` and an
    exclusive ``valid_to``, NULL for the current one.  ``attributes`` maps its columns to their
    names in the result.  They are NULL where no version fits; every row is kept once.

    The join is on the key alone, so each version is held once, however long it was valid.  A
    history takes several times its stored size in memory, so it is never broadcast: both sides are
    shuffled, and Spark splits the rows of a popular key.
    """
    carried = [F.col(c).alias(f"_{name}") for c, name in attributes.items()]
    versions = stored(history.select(F.col(key).alias("_key"), "valid_from", "valid_to", *carried), "versions").hint("merge")
    fits = (
        (rows[key] == F.col("_key"))
        & (F.col("valid_from") <= rows[at])
        & (F.col("valid_to").isNull() | (rows[at] < F.col("valid_to")))
    )
    found = rows.join(versions, fits, "left")
    return found.select(*[rows[c] for c in rows.columns], *[F.col(f"_{name}").alias(name) for name in attributes.values()])
