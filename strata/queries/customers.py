"""Customer queries: silver reports, standardisation and the type 1 / type 2 dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import email_problem
from strata.operators.aggregates import count_non_null_by, max_key
from strata.operators.cleaning import standardize_customers
from strata.operators.filters import filter_equals
from strata.operators.joins import join_existing_rows, join_new_rows
from strata.operators.keys import assign_surrogate_keys
from strata.operators.upsert import upsert_rows
from strata.plans.gold import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    CUSTOMER_SK,
    customer_history,
    latest_customers,
    load_customer_dimension,
)
from strata.queries.common import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    customer_batches,
    initial_customer_dimension,
    instant,
    latest_batch2_customers,
    loaded_customer_dimension,
    raw_table,
    silver_customers,
)
from strata.session import new_run_root
from strata.sources.tables import Warehouse, publish

DIM_COLUMNS = [CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, CUSTOMER_SK, "update_date"]


def customers_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows per email domain (exact text), largest first."""
    counts = count_non_null_by(silver_customers(spark, data_dir), "domains", "customer_id", "total_customers")
    return counts.orderBy(F.desc("total_customers"))


CUSTOMERS_BY_DOMAIN_SQL = """
SELECT s.domains, count(s.customer_id) AS total_customers
FROM (SELECT customer_id,
             CASE WHEN len(string_split(email, '@')) >= 2 THEN string_split(email, '@')[2] END AS domains
      FROM raw_customers) AS s
GROUP BY 1
ORDER BY 2 DESC
"""


def customers_in_domain(spark: SparkSession, data_dir: str, domain: str = "gmail.com") -> DataFrame:
    """Silver customers whose domain equals ``domain`` byte for byte."""
    return filter_equals(silver_customers(spark, data_dir), "domains", domain)


def customer_latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest silver record of every customer."""
    return latest_customers(silver_customers(spark, data_dir))


def customers_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_customers(
        raw_table(spark, data_dir, "raw_customers"), raw_table(spark, data_dir, "raw_regions")
    )


def customers_bad_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records whose email is missing or malformed, with the reason, as a table."""
    raw = raw_table(spark, data_dir, "raw_customers")
    rows = raw.select("customer_id", "email", email_problem("email").alias("reason"), "landed_at", "source_file")
    wh = Warehouse(new_run_root(spark, "customers_quarantine"))
    bad = rows.filter(F.col("reason").isNotNull())
    publish(spark, bad, "silver.customers_quarantine", wh.table_dir("silver", "customers_quarantine"))
    return spark.read.table("silver.customers_quarantine")


CUSTOMERS_BAD_EMAILS_SQL = """
SELECT customer_id, email,
       CASE WHEN trim(email) IS NULL OR trim(email) = '' THEN 'missing'
            WHEN strpos(trim(email), '@') = 0 THEN 'no_at'
            WHEN length(trim(email)) - length(replace(trim(email), '@', '')) > 1 THEN 'several_at'
            ELSE 'empty_part' END AS reason,
       landed_at, source_file
FROM raw_customers
WHERE email IS NULL OR NOT regexp_full_match(trim(email), '[^@]+@[^@]+')
"""


def customers_by_clean_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per standardised email domain (NULL for invalid emails)."""
    std = customers_standardized(spark, data_dir)
    return std.groupBy("domains").agg(F.count_distinct("customer_id").alias("customers"))


def approx_distinct_customers_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per standardised domain, from sketches of 2^14 buckets.

    The sketches are exact for small groups and off by about 1% for large ones.
    """
    std = customers_standardized(spark, data_dir)
    sketches = std.groupBy("domains").agg(F.hll_sketch_agg("customer_id", F.lit(14)).alias("sketch"))
    return sketches.select("domains", F.hll_sketch_estimate("sketch").alias("approx_customers"))


def dim_customers_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the type 1 dimension, written and registered as gold.dimcustomers."""
    wh = Warehouse(new_run_root(spark, "dimcustomers"))
    batch1, _ = customer_batches(spark, data_dir)
    name = load_customer_dimension(spark, wh, batch1, instant(FIRST_LOAD_TIME))
    return spark.read.table(name)


def dim_customers_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load, then the second batch upserted: keys are never reassigned."""
    wh = Warehouse(new_run_root(spark, "dimcustomers"))
    batch1, batch2 = customer_batches(spark, data_dir)
    load_customer_dimension(spark, wh, batch1, instant(FIRST_LOAD_TIME))
    name = load_customer_dimension(spark, wh, batch2, instant(SECOND_LOAD_TIME))
    return spark.read.table(name)


def dim_customers_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from all silver customers, reassigning keys from 1."""
    wh = Warehouse(new_run_root(spark, "dimcustomers"))
    batch1, _ = customer_batches(spark, data_dir)
    load_customer_dimension(spark, wh, batch1, instant(SECOND_LOAD_TIME))
    name = load_customer_dimension(
        spark, wh, silver_customers(spark, data_dir), instant(SECOND_LOAD_TIME), full_refresh=True
    )
    return spark.read.table(name)


def customers_new_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 2 customers (latest record) the initial dimension does not hold."""
    batch = latest_batch2_customers(spark, data_dir).select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES)
    return join_new_rows(batch, initial_customer_dimension(spark, data_dir), CUSTOMER_KEY)


def customers_known_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 2 customers already in the initial dimension, with their stored key."""
    batch = latest_batch2_customers(spark, data_dir).select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES)
    return join_existing_rows(batch, initial_customer_dimension(spark, data_dir), CUSTOMER_KEY, [CUSTOMER_SK])


def assign_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for the new batch 2 customers, consecutive above the stored maximum."""
    dim = initial_customer_dimension(spark, data_dir)
    new = join_new_rows(latest_batch2_customers(spark, data_dir).select(CUSTOMER_KEY), dim, CUSTOMER_KEY)
    return assign_surrogate_keys(new, [CUSTOMER_KEY], max_key(dim, CUSTOMER_SK), CUSTOMER_SK)


def max_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest key of the initial dimension, 0 when it is empty."""
    dim = initial_customer_dimension(spark, data_dir)
    return dim.agg(F.coalesce(F.max(CUSTOMER_SK), F.lit(0)).cast("bigint").alias("max_key"))


def dim_customers_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded dimension ordered by surrogate key."""
    return loaded_customer_dimension(spark, data_dir).select(*DIM_COLUMNS).orderBy(CUSTOMER_SK)


def upsert_customers_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 1's latest records upserted with batch 2's, published as a new table version."""
    batch1, batch2 = customer_batches(spark, data_dir)
    target = latest_customers(batch1)
    source = latest_customers(batch2)
    wh = Warehouse(new_run_root(spark, "customers_upsert"))
    root = wh.table_dir("silver", "customers_latest")
    publish(spark, target, "silver.customers_latest", root)
    merged = upsert_rows(spark.read.table("silver.customers_latest"), source, [CUSTOMER_KEY])
    publish(spark, merged, "silver.customers_latest", root)
    return spark.read.table("silver.customers_latest")


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full customer history as a type 2 dimension, written as gold.dimcustomers_history."""
    wh = Warehouse(new_run_root(spark, "dimcustomers_history"))
    history = customer_history(silver_customers(spark, data_dir))
    publish(spark, history, "gold.dimcustomers_history", wh.table_dir("gold", "dimcustomers_history"))
    return spark.read.table("gold.dimcustomers_history")

