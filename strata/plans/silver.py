"""Silver layer: cleaned copies of bronze, one output row per bronze row.

The ``*_rows`` functions are pure DataFrame transforms that work on batch and streaming
DataFrames alike.  The jobs run them as streams over the bronze folders, so each bronze
row is cleaned exactly once across runs and a rerun with nothing new adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.catalog import call_function, create_discount_function
from strata.functions.dates import parse_utc_timestamp, utc_year
from strata.functions.text import email_domain, full_name
from strata.sources.schema_tracking import RESCUE_COLUMN, load_schema
from strata.sources.tables import Warehouse, publish, register_stream_table
from strata.streaming.runner import start_available

SILVER_TABLES = {
    "orders": "orders_silver",
    "customers": "customers_silver",
    "products": "products_silver",
    "regions": "regions_silver",
}


def silver_orders_rows(bronze: DataFrame, month_first_dates: bool = False) -> DataFrame:
    """Order date parsed as a UTC instant (NULL when unparseable) and its UTC year added."""
    parsed = parse_utc_timestamp("order_date", month_first=month_first_dates)
    return bronze.drop(RESCUE_COLUMN).withColumns(
        {"order_date": parsed, "year": utc_year(parsed).cast("int")}
    )


def silver_customers_rows(bronze: DataFrame) -> DataFrame:
    """Email domain and full name added; name parts and the rescue column dropped."""
    return bronze.withColumns(
        {"domains": email_domain("email"), "full_name": full_name("first_name", "last_name")}
    ).drop("first_name", "last_name", RESCUE_COLUMN)


def silver_products_rows(bronze: DataFrame, discount_function: str) -> DataFrame:
    """Discounted price added through the catalog discount function."""
    return bronze.drop(RESCUE_COLUMN).withColumn(
        "discounted_price", call_function(discount_function, "price")
    )


def silver_regions_rows(bronze: DataFrame) -> DataFrame:
    return bronze.drop(RESCUE_COLUMN)


def bronze_schema(spark: SparkSession, wh: Warehouse, dataset: str):
    schema = load_schema(spark, wh.schema_dir(dataset))
    if schema is None:
        raise RuntimeError(f"dataset {dataset} has not been ingested into bronze yet")
    return schema.add(RESCUE_COLUMN, "string", True)


def start_silver_stream(
    spark: SparkSession,
    wh: Warehouse,
    dataset: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Stream new bronze rows of ``dataset`` through ``transform`` into its silver folder."""
    reader = spark.readStream.schema(bronze_schema(spark, wh, dataset)).option("recursiveFileLookup", "true")
    source = reader.parquet(wh.table_dir("bronze", dataset))
    name = SILVER_TABLES[dataset]
    writer = (
        transform(source)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("compression", "zstd")
        .option("path", wh.table_dir("silver", name))
    )
    return start_available(writer, wh.checkpoint(f"silver_{name}"))


def silver_transform(spark: SparkSession, wh: Warehouse, dataset: str) -> Callable[[DataFrame], DataFrame]:
    if dataset == "orders":
        return lambda df: silver_orders_rows(df, wh.month_first_dates)
    if dataset == "customers":
        return silver_customers_rows
    if dataset == "products":
        fn = create_discount_function(spark, "silver")
        return lambda df: silver_products_rows(df, fn)
    raise ValueError(f"no silver stream for {dataset}")


def silver_schema(spark: SparkSession, wh: Warehouse, dataset: str):
    """Schema of a silver table: the silver transform applied to the tracked bronze schema."""
    empty = spark.createDataFrame([], bronze_schema(spark, wh, dataset))
    return silver_transform(spark, wh, dataset)(empty).schema


def register_silver(spark: SparkSession, wh: Warehouse, dataset: str) -> str:
    name = SILVER_TABLES[dataset]
    register_stream_table(
        spark, f"silver.{name}", wh.table_dir("silver", name), schema=silver_schema(spark, wh, dataset)
    )
    return f"silver.{name}"


def refresh_silver_regions(spark: SparkSession, wh: Warehouse) -> str:
    """Replace the silver regions table with the bronze regions table, read by name."""
    rows = silver_regions_rows(spark.read.table("bronze.regions"))
    publish(spark, rows, "silver.regions_silver", wh.table_dir("silver", "regions_silver"))
    return "silver.regions_silver"


def bronze_as_batch(raw: DataFrame) -> DataFrame:
    """A landed table read in one batch, shaped as its bronze table (rescue column NULL)."""
    return raw.withColumn(RESCUE_COLUMN, F.lit(None).cast("string"))
