"""Cleaning: standardise text, handle missing values, map states to the region list."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import full_name, standard_email, trim_to_null, trim_white


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any required column (empty text is kept)."""
    return df.dropna(how="any", subset=list(required))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns by defaults; other NULLs stay."""
    return df.fillna(dict(defaults))


def region_state_map(regions: DataFrame) -> DataFrame:
    """Distinct (region_id, region, state) for every state listed by a region."""
    return (
        regions.select("region_id", "region", F.explode("states").alias("state"))
        .distinct()
    )


def standardize_customers(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Trimmed names, city and state; lower-cased, validated email and its domain.

    A state equal to a listed state ignoring case takes the listed spelling.  The result
    is unchanged when standardised again.
    """
    listed = (
        regions.select(F.explode("states").alias("_listed"))
        .filter(F.col("_listed").isNotNull())
        .groupBy(F.lower(F.col("_listed")).alias("_state_key"))
        .agg(F.min("_listed").alias("_listed"))
    )
    email = standard_email("email")
    first = trim_to_null("first_name")
    last = trim_to_null("last_name")
    out = customers.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        full_name(first, last).alias("full_name"),
        email.alias("email"),
        F.get(F.split(email, "@"), 1).alias("domains"),
        trim_to_null("city").alias("city"),
        trim_white("state").alias("state"),
        "updated_at",
        "landed_at",
        "source_file",
    )
    mapped = out.join(listed, F.lower(out["state"]) == listed["_state_key"], "left")
    return mapped.withColumn("state", F.coalesce(F.col("_listed"), F.col("state"))).drop(
        "_listed", "_state_key"
    )
