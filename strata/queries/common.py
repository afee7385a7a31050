"""Shared inputs of the queries: raw tables, silver views of them and the load batches."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.catalog import create_discount_function
from strata.plans.gold import customer_dimension, latest_customers, product_history, validated_products
from strata.plans.silver import (
    bronze_as_batch,
    silver_customers_rows,
    silver_orders_rows,
    silver_products_rows,
    silver_regions_rows,
)

# Load schedule of the customer dimension: the first batch holds the rows landed before
# FIRST_LOAD_TIME and is loaded at that time; the rest is loaded at SECOND_LOAD_TIME.
FIRST_LOAD_TIME = datetime(2023, 1, 1, tzinfo=timezone.utc)
SECOND_LOAD_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
# The fact's first load holds the order rows landed before this instant.
FACT_FIRST_LOAD_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def instant(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_orders_rows(bronze_as_batch(raw_table(spark, data_dir, "raw_orders")))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_customers_rows(bronze_as_batch(raw_table(spark, data_dir, "raw_customers")))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    fn = create_discount_function(spark, "silver")
    return silver_products_rows(bronze_as_batch(raw_table(spark, data_dir, "raw_products")), fn)


def silver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_regions_rows(bronze_as_batch(raw_table(spark, data_dir, "raw_regions")))


def customer_batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Silver customer rows landed before and from the first load time."""
    rows = silver_customers(spark, data_dir)
    early = F.col("landed_at") < instant(FIRST_LOAD_TIME)
    return rows.filter(early), rows.filter(~early)


def initial_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    batch1, _ = customer_batches(spark, data_dir)
    return customer_dimension(None, batch1, instant(FIRST_LOAD_TIME))


def loaded_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after the first load and the incremental second load."""
    batch1, batch2 = customer_batches(spark, data_dir)
    dim1 = customer_dimension(None, batch1, instant(FIRST_LOAD_TIME))
    return customer_dimension(dim1, batch2, instant(SECOND_LOAD_TIME))


def latest_batch2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, batch2 = customer_batches(spark, data_dir)
    return latest_customers(batch2)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_history(validated_products(silver_products(spark, data_dir)))
