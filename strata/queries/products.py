"""Product queries: silver reports, expectations and the type 2 product dimension."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.catalog import DISCOUNT_FUNCTION, register_upper_function
from strata.operators.aggregates import latest_per_key
from strata.operators.cleaning import drop_missing, fill_defaults
from strata.operators.quality import PRODUCT_RULES, expectation_report, quarantine
from strata.operators.ranking import with_neighbour
from strata.operators.scd import current_versions, versions_as_of
from strata.plans.gold import (
    DIM_PRODUCTS,
    PRODUCT_KEY,
    PRODUCT_RECORD_ORDER,
    PRODUCT_TRACKED,
    apply_product_changes,
    declare_product_dimension,
    validated_products,
)
from strata.plans.history import history_table
from strata.queries.common import instant, product_dimension, silver_products
from strata.session import new_run_root
from strata.sources.tables import Warehouse, publish

# The instant at which the as-of report reads the product dimension.
AS_OF_INSTANT = datetime(2023, 1, 1, tzinfo=timezone.utc)


def product_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price beside the discounted price, computed by the catalog SQL function from SQL."""
    silver_products(spark, data_dir).createOrReplaceTempView("products_silver_batch")
    return spark.sql(
        f"SELECT product_id, price, silver.{DISCOUNT_FUNCTION}(price) AS discounted_price "
        "FROM products_silver_batch"
    )


PRODUCT_DISCOUNT_REPORT_SQL = """
SELECT product_id, price, price * 0.90 AS discounted_price FROM raw_products
"""


def product_brand_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand upper-cased by the Python function ``upper_func``, called from SQL."""
    fn = register_upper_function(spark)
    silver_products(spark, data_dir).createOrReplaceTempView("products_silver_batch")
    return spark.sql(f"SELECT product_id, brand, {fn}(brand) AS brand_upper FROM products_silver_batch")


def product_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest silver record of every product; no validation rules applied."""
    return latest_per_key(silver_products(spark, data_dir), [PRODUCT_KEY], PRODUCT_RECORD_ORDER, drop_null_keys=True)


def products_nulls_handled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing an id or name dropped; NULL brand and category become ``Unknown``."""
    rows = drop_missing(silver_products(spark, data_dir), ["product_id", "product_name"])
    return fill_defaults(rows, {"brand": "Unknown", "category": "Unknown"})


def products_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return expectation_report(silver_products(spark, data_dir), PRODUCT_RULES)


PRODUCTS_EXPECTATION_REPORT_SQL = """
SELECT 'rule1' AS rule, 'product_id IS NOT NULL' AS predicate,
       count(*) FILTER (WHERE product_id IS NULL) AS failed_rows, count(*) AS checked_rows
FROM raw_products
UNION ALL
SELECT 'rule2', 'product_name IS NOT NULL',
       count(*) FILTER (WHERE product_name IS NULL), count(*)
FROM raw_products
"""


def products_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a product rule, with the failed rule names, written as a table."""
    rows = quarantine(silver_products(spark, data_dir), PRODUCT_RULES)
    wh = Warehouse(new_run_root(spark, "products_quarantine"))
    publish(spark, rows, "silver.products_quarantine", wh.table_dir("silver", "products_quarantine"))
    return spark.read.table("silver.products_quarantine")


def dim_products_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 product history, written and registered as gold.dimproducts."""
    wh = Warehouse(new_run_root(spark, "dimproducts"))
    stage = validated_products(silver_products(spark, data_dir))
    declare_product_dimension(spark, wh, stage.schema)
    apply_product_changes(spark, wh, stage)
    return history_table(spark, wh, DIM_PRODUCTS)


def dim_products_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_versions(product_dimension(spark, data_dir)).select(
        PRODUCT_KEY, *PRODUCT_TRACKED, "valid_from"
    )


def dim_products_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_as_of(product_dimension(spark, data_dir), instant(AS_OF_INSTANT))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose price is not null-safe equal to the previous version's."""
    history = product_dimension(spark, data_dir).select(PRODUCT_KEY, "valid_from", "price")
    paired = with_neighbour(history, [PRODUCT_KEY], [F.col("valid_from").asc()], ["price"], -1, "old_")
    return paired.filter(F.col("_has_old_") & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        PRODUCT_KEY, "valid_from", "old_price", F.col("price").alias("new_price")
    )
