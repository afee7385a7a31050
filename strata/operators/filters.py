"""Row filters that Catalyst can push into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case-sensitive, no trimming)."""
    return df.filter(F.col(col) == F.lit(value))
