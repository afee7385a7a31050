"""Distinct buyers of any span of months, from one small sketch for each month.

A sketch (HyperLogLog) estimates how many different values it has seen.  Sketches can be merged:
the result is the same as if one sketch had seen all values.  So a buyer who orders in several
months of a span counts once, and new orders are added to their month without reading old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_month_text
from strata.sources.tables import Warehouse, owned_table_exists, publish

MONTHLY_BUYERS = "gold.monthly_buyers"
#: A sketch has 2^14 registers of one byte, which gives a standard error of 0.8 %.
SKETCH_SIZE = 14


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """``month`` and the ``sketch`` of its customers, from silver orders.

    Orders without a date or a customer are left out.
    """
    counted = orders.filter("customer_id is not null and order_date is not null")
    return counted.groupBy(utc_month_text("order_date").alias("month")).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch"))


def add_buyers(spark: SparkSession, wh: Warehouse, orders: DataFrame) -> None:
    """Merge the customers of new orders into the stored sketches; repeated orders change nothing."""
    root = wh.table_dir("gold", "monthly_buyers")
    sketches = buyer_sketches(orders)
    if owned_table_exists(spark, MONTHLY_BUYERS, root):
        both = spark.read.table(MONTHLY_BUYERS).unionByName(sketches)
        sketches = both.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    publish(spark, sketches, MONTHLY_BUYERS, root)


def buyers_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated ``buyers`` from the start of ``from_month`` to the end of ``to_month``.

    There is a row for every two months with orders.  The input has one row for each month, so the
    join of its months stays small.
    """
    first = sketches.select(F.col("month").alias("from_month"))
    last = sketches.select(F.col("month").alias("to_month"))
    spans = first.join(last, F.col("from_month") <= F.col("to_month"))
    inside = spans.join(sketches, F.col("month").between(F.col("from_month"), F.col("to_month")))
    merged = inside.groupBy("from_month", "to_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("sketch").cast("double").alias("buyers"))
