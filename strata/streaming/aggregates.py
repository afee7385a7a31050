"""Incremental aggregates maintained from a stream.

Daily revenue is a stateful streaming aggregate without a watermark: state holds one row
per calendar day (a few thousand rows, however large the input), so a row is counted
however late it arrives.  Each trigger publishes the complete, small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.dates import utc_date
from strata.sources.tables import Warehouse, publish
from strata.streaming.runner import start_available

DAILY_REVENUE = "gold.daily_revenue"


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Order lines and revenue per UTC day of order_date (batch or stream)."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(utc_date("order_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("total_amount").alias("revenue"))
    )


def start_daily_revenue(spark: SparkSession, wh: Warehouse, silver_schema: StructType) -> StreamingQuery:
    source = spark.readStream.schema(silver_schema).parquet(wh.table_dir("silver", "orders_silver"))
    root = wh.table_dir("gold", "daily_revenue")
    writer = (
        daily_revenue(source)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _id: publish(spark, df, DAILY_REVENUE, root))
    )
    return start_available(writer, wh.checkpoint("gold_daily_revenue"))
