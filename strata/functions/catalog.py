"""Functions stored in the catalog or registered for SQL.

``discount_func`` is a SQL function: Spark inlines its body, so calls stay in generated
code.  ``upper_func`` is a Python function callable from SQL; it is Arrow-batched (one
pandas call per batch, not per row) and maps NULL to NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

DISCOUNT_FUNCTION = "discount_func"
UPPER_FUNCTION = "upper_func"

# The discount applied to list prices: 10% off, unrounded.
DISCOUNT_SQL_BODY = "price * 0.90"


def create_discount_function(spark: SparkSession, database: str | None = None) -> str:
    """Create or replace ``discount_func(DOUBLE) -> DOUBLE`` in the catalog; return its name."""
    name = f"{database}.{DISCOUNT_FUNCTION}" if database else DISCOUNT_FUNCTION
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {name}(price DOUBLE) RETURNS DOUBLE "
        f"RETURN {DISCOUNT_SQL_BODY}"
    )
    return name


def call_function(name: str, *cols: Column | str) -> Column:
    """Call a catalog function from the DataFrame API."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def register_upper_function(spark: SparkSession) -> str:
    """Register ``upper_func(STRING) -> STRING`` for SQL in this session.

    The function is defined here so it is shipped to Python workers by value and does not
    need this package installed on them.
    """

    def upper_batch(values: pd.Series) -> pd.Series:
        # Python's str.upper applies full Unicode case mapping (ß -> SS); NULL stays NULL.
        return values.str.upper()

    spark.udf.register(UPPER_FUNCTION, pandas_udf(upper_batch, StringType()))
    return UPPER_FUNCTION
