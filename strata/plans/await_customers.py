"""Order lines with their customer's state, held back while the customer is not known yet.

A line is released when a record of its customer has landed, or after ``PATIENCE`` without one.
Each run takes the new lines from the order stream and the lines that still wait, releases those
that are due, and keeps the others for the next run.  All times are landing times, so the result does
not depend on how the rows are divided into runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.versions import join_valid_version
from strata.plans.gold import CUSTOMER_RECORD_ORDER, SILVER_CUSTOMERS, SILVER_ORDERS
from strata.sources.tables import Warehouse, append_batch, list_subdirs, make_folder, path_exists, register_stream_table
from strata.streaming.runner import await_all, start_available

ORDERS_WITH_STATE = "gold.orders_with_state"
LINE = ["order_id", "customer_id", "product_id", "total_amount", "landed_at", "source_file"]
PATIENCE = "INTERVAL 168 HOURS"


def known_states(customers: DataFrame) -> DataFrame:
    """Each customer's state as the records that had landed by then tell it, from ``valid_from`` on."""
    record = F.struct(*CUSTOMER_RECORD_ORDER)
    landed = customers.filter("customer_id is not null").groupBy("customer_id", "landed_at").agg(F.max(record).alias("record"))
    by_time = Window.partitionBy("customer_id").orderBy("landed_at")
    latest = F.max("record").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return landed.select(
        "customer_id",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
        latest["state"].alias("state"),
    )


def release_times(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``released_at``, as far as the ``customers`` landed so far tell."""
    first = customers.groupBy("customer_id").agg(F.min("landed_at").alias("_first"))
    latest = F.col("landed_at") + F.expr(PATIENCE)
    known = F.greatest("landed_at", F.least("_first", latest))
    return lines.join(first, "customer_id", "left").select(*LINE, F.when(F.col("_first").isNull(), latest).otherwise(known).alias("released_at"))


def release_orders(spark: SparkSession, wh: Warehouse, until: Column | None = None, **options: object) -> None:
    """Append the lines that are due before ``until`` to ``gold.orders_with_state``.

    All orders and customers that landed before ``until`` must be in silver.  Without it, time runs on
    until no line waits.  A run that was stopped is completed by the next one.
    """
    folder, waiting = wh.table_dir("gold", "orders_with_state"), wh.table_dir("gold", "orders_waiting")
    run = 1 + sum(name.startswith("b") for name in list_subdirs(spark, waiting))
    new = f"{waiting}/new{run:010d}"
    stream = spark.readStream.options(**options).table(SILVER_ORDERS).select(*LINE)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: append_batch(spark, batch, new, batch_id))
    await_all([start_available(writer, wh.checkpoint("gold_orders_with_state"))])

    silver, customers = spark.read.table(SILVER_ORDERS).select(*LINE), spark.read.table(SILVER_CUSTOMERS)
    lines = spark.createDataFrame([], silver.schema)
    for earlier in (f"{waiting}/b{run - 1:010d}", new):
        if path_exists(spark, earlier):
            lines = lines.unionAll(spark.read.schema(silver.schema).option("recursiveFileLookup", "true").parquet(earlier))
    if until is not None:
        customers = customers.filter(F.col("landed_at") < until)
    timed = release_times(lines, customers)
    due = F.lit(True) if until is None else F.col("released_at") < until
    released = join_valid_version(timed.filter(due), known_states(customers), "customer_id", "released_at", {"state": "state"})
    released = released.select(*LINE, "state", "released_at")
    append_batch(spark, released, folder, run)
    append_batch(spark, timed.filter(~due).select(*LINE), waiting, run)

    make_folder(spark, folder)
    register_stream_table(spark, ORDERS_WITH_STATE, folder, StructType(released.schema.fields))
