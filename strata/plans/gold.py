"""Gold layer: the type 1 customer dimension, the type 2 product dimension and the fact.

Pure functions (``latest_customers``, ``customer_dimension``, ``product_history``,
``fact_rows``) compute table contents; the ``load_*`` jobs decide between first load and
upsert by whether the table exists, publish a new version and register it by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from strata.functions.dates import utc_month_text
from strata.operators.aggregates import dedup_by_key, latest_per_key
from strata.operators.joins import KeyLookup, join_resolve_keys
from strata.operators.quality import PRODUCT_RULES, expect_or_drop, expectation_report, quarantine
from strata.operators.scd import current_versions, scd1_apply
from strata.plans.history import History, apply_changes, declare_history, history_table
from strata.session import stored
from strata.sources.partitions import partitioned_table, replace_partitions, snapshot
from strata.sources.tables import (
    Warehouse,
    append_batch,
    make_folder,
    owned_table_exists,
    publish,
    register_stream_table,
)
from strata.streaming.runner import await_all, start_available

CUSTOMER_KEY = "customer_id"
CUSTOMER_SK = "DimCustomerKey"
CUSTOMER_ATTRIBUTES = ["email", "city", "state", "domains", "full_name"]
# A customer's latest record: greatest update time, then landing time, file and values.
CUSTOMER_RECORD_ORDER = ["updated_at", "landed_at", "source_file", "email", "city", "state", "full_name"]

PRODUCT_KEY = "product_id"
PRODUCT_SK = "DimProductKey"
PRODUCT_SEQUENCE = "updated_at"
PRODUCT_TRACKED = ["product_name", "brand", "category", "price", "discounted_price"]
# One change per product and update time: the latest landed, then by file and values.
PRODUCT_CHANGE_ORDER = ["landed_at", "source_file", "product_name", "brand", "category", "price"]
PRODUCT_RECORD_ORDER = ["updated_at", "landed_at", "source_file", "product_name", "brand", "category", "price"]

#: The fact is stored by order month, so an upsert rewrites only the months it touches.
FACT_PARTITION = "order_month"
FACT_GRAIN = ["order_id", "customer_id", "product_id"]
#: Parts into which the orders of each customer are dealt while the fact is loaded.
CUSTOMER_PARTS = 8
# The surviving row of a grain: latest landed, then largest amount, file, date and channel.
FACT_SURVIVOR_ORDER = ["landed_at", "total_amount", "source_file", "order_date", "channel"]

DIM_CUSTOMERS = "gold.dimcustomers"
DIM_PRODUCTS = "gold.dimproducts"
SILVER_PRODUCTS = "silver.products_silver"
PRODUCT_STAGE = "gold.dimproducts_stage"
PRODUCT_QUARANTINE = "quality.products_quarantine"
PRODUCT_EXPECTATIONS = "quality.products_expectations"
PRODUCT_RUN_LOG = "quality.products_run_log"
PRODUCT_CHANGES = "product_changes"
RUN_LOG_COLUMNS = "run int, rule string, checked_rows long, failed_rows long, stage_rows long, quarantine_rows long, history_rows long"
SILVER_ORDERS = "silver.orders_silver"
FACT_ORDERS = "gold.factorders"


# ---------------------------------------------------------------- customers (type 1)

def latest_customers(silver_customers: DataFrame) -> DataFrame:
    """The latest silver record of every customer (NULL ids dropped)."""
    return latest_per_key(silver_customers, [CUSTOMER_KEY], CUSTOMER_RECORD_ORDER, drop_null_keys=True)


def customer_dimension(dim: DataFrame | None, batch: DataFrame, load_time: Column) -> DataFrame:
    """Dimension contents after loading a batch of silver customer rows at ``load_time``."""
    return scd1_apply(
        dim, latest_customers(batch), CUSTOMER_KEY, CUSTOMER_SK, CUSTOMER_ATTRIBUTES, load_time
    )


def load_customer_dimension(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    load_time: Column,
    full_refresh: bool = False,
) -> str:
    """Load a batch into ``gold.dimcustomers``.

    The first load (no table yet) numbers customers from 1; later loads upsert and never
    reassign a key.  ``full_refresh=True`` rebuilds the table from the batch alone.
    """
    root = wh.table_dir("gold", "dimcustomers")
    exists = owned_table_exists(spark, DIM_CUSTOMERS, root)
    dim = spark.read.table(DIM_CUSTOMERS) if exists and not full_refresh else None
    publish(spark, customer_dimension(dim, batch, load_time), DIM_CUSTOMERS, root)
    return DIM_CUSTOMERS


# ---------------------------------------------------------------- customers (type 2)

SILVER_CUSTOMERS = "silver.customers_silver"
CUSTOMER_HISTORY = "gold.dimcustomers_history"
CUSTOMER_CHANGES = "customer_changes"
# One change per customer and update time: the latest landed, then by file and values.
CUSTOMER_CHANGE_ORDER = ["landed_at", "source_file", "email", "city", "state", "full_name"]


CUSTOMER_VERSIONS = History(CUSTOMER_HISTORY, CUSTOMER_KEY, "updated_at", CUSTOMER_ATTRIBUTES, CUSTOMER_CHANGE_ORDER)


def customer_history(silver_customers: DataFrame) -> DataFrame:
    """Type 2 customer history from silver customer rows sequenced by update time."""
    return CUSTOMER_VERSIONS.versions(silver_customers)


def apply_customer_changes(spark: SparkSession, wh: Warehouse, batch: DataFrame) -> None:
    """Bring the history of the customers in ``batch`` (silver rows) up to date."""
    apply_changes(spark, wh, CUSTOMER_VERSIONS, batch)


def start_customer_history(spark: SparkSession, wh: Warehouse, **options: object) -> StreamingQuery:
    """Keep the customer history current from the streaming view ``customer_changes``."""
    empty = spark.createDataFrame([], spark.read.table(SILVER_CUSTOMERS).schema)
    declare_history(spark, wh, CUSTOMER_HISTORY, customer_history(empty).schema)
    spark.readStream.options(**options).table(SILVER_CUSTOMERS).createOrReplaceTempView(CUSTOMER_CHANGES)
    writer = spark.table(CUSTOMER_CHANGES).writeStream.foreachBatch(
        lambda df, _batch_id: apply_customer_changes(spark, wh, df)
    )
    return start_available(writer, wh.checkpoint("gold_dimcustomers_history"))


# ---------------------------------------------------------------- products (type 2)

PRODUCT_VERSIONS = History(DIM_PRODUCTS, PRODUCT_KEY, PRODUCT_SEQUENCE, PRODUCT_TRACKED, PRODUCT_CHANGE_ORDER)


def validated_products(silver_products: DataFrame) -> DataFrame:
    return expect_or_drop(silver_products, PRODUCT_RULES)


def product_history(stage_rows: DataFrame) -> DataFrame:
    """Type 2 product history from validated product rows sequenced by update time."""
    return PRODUCT_VERSIONS.versions(stage_rows)


def history_schema(stage_schema: StructType) -> StructType:
    fields = {f.name: f.dataType for f in stage_schema.fields}
    out = StructType()
    for c in [PRODUCT_KEY, *PRODUCT_TRACKED]:
        out = out.add(c, fields[c], True)
    return (
        out.add("valid_from", fields[PRODUCT_SEQUENCE], True)
        .add("valid_to", fields[PRODUCT_SEQUENCE], True)
        .add("is_current", "boolean", True)
    )


def validate_products(spark: SparkSession, wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch of silver products, and how many of its rows fail each rule.

    Rows that pass all rules go to the stage, the others to the quarantine, with the names of the
    failed rules.  A replayed batch changes none of the tables.
    """
    append_batch(spark, validated_products(batch), wh.table_dir("gold", "dimproducts_stage"), batch_id)
    append_batch(spark, quarantine(batch, PRODUCT_RULES), wh.table_dir("quality", "products_quarantine"), batch_id)
    counts = expectation_report(batch, PRODUCT_RULES).withColumn("batch", F.lit(batch_id).cast("long"))
    append_batch(spark, counts, wh.table_dir("quality", "products_expectations"), batch_id)


def start_product_stage(spark: SparkSession, wh: Warehouse, **options: object) -> StreamingQuery:
    """Validate what is new in the table ``silver.products_silver``.

    ``options`` are those of Spark's file stream, such as ``maxFilesPerTrigger``.
    """
    writer = spark.readStream.options(**options).table(SILVER_PRODUCTS).writeStream.foreachBatch(
        lambda batch, batch_id: validate_products(spark, wh, batch, batch_id)
    )
    return start_available(writer, wh.checkpoint("gold_dimproducts_stage"))


def register_product_stage(spark: SparkSession, wh: Warehouse) -> str:
    """Name the stage, the quarantine and the expectation results in the catalog."""
    silver = spark.createDataFrame([], spark.read.table(SILVER_PRODUCTS).schema)
    report = expectation_report(silver, PRODUCT_RULES).withColumn("batch", F.lit(0).cast("long"))
    for name, rows in ((PRODUCT_STAGE, silver), (PRODUCT_QUARANTINE, quarantine(silver, PRODUCT_RULES)), (PRODUCT_EXPECTATIONS, report)):
        folder = wh.table_dir(*name.split("."))
        make_folder(spark, folder)
        register_stream_table(spark, name, folder, StructType([StructField(f.name, f.dataType) for f in rows.schema.fields]))
    return PRODUCT_STAGE


def declare_product_dimension(spark: SparkSession, wh: Warehouse, stage_schema: StructType) -> None:
    """Create the (empty) history table before the first change arrives."""
    declare_history(spark, wh, DIM_PRODUCTS, history_schema(stage_schema))


def apply_product_changes(spark: SparkSession, wh: Warehouse, batch: DataFrame) -> None:
    """Bring the history of the products in ``batch`` (validated rows) up to date."""
    apply_changes(spark, wh, PRODUCT_VERSIONS, batch)


def start_product_history(spark: SparkSession, wh: Warehouse, **options: object) -> StreamingQuery:
    """Keep ``gold.dimproducts`` current from the stage, batch by batch.

    The changes are read through the streaming view ``product_changes``.
    """
    declare_product_dimension(spark, wh, spark.read.table(PRODUCT_STAGE).schema)
    spark.readStream.options(**options).table(PRODUCT_STAGE).createOrReplaceTempView(PRODUCT_CHANGES)
    writer = spark.table(PRODUCT_CHANGES).writeStream.foreachBatch(
        lambda df, _batch_id: apply_product_changes(spark, wh, df)
    )
    return start_available(writer, wh.checkpoint("gold_dimproducts"))


def run_products(spark: SparkSession, wh: Warehouse) -> None:
    """Validate new products, update their history and log the run.

    The log lists for each rule how many rows this run checked and how many of them failed, and
    the sizes of the tables after it.  What a stopped run has processed counts for the next one
    that completes.
    """
    register_product_stage(spark, wh)
    await_all([start_product_stage(spark, wh)])
    register_product_stage(spark, wh)
    await_all([start_product_history(spark, wh)])

    folder = wh.table_dir("quality", "products_run_log")
    make_folder(spark, folder)
    register_stream_table(spark, PRODUCT_RUN_LOG, folder, StructType.fromDDL(RUN_LOG_COLUMNS))
    log = spark.read.table(PRODUCT_RUN_LOG)
    run = (log.agg(F.max("run")).first()[0] or 0) + 1
    before = log.groupBy("rule").agg(F.sum("checked_rows").alias("checked"), F.sum("failed_rows").alias("failed"))
    rules = spark.createDataFrame([(rule,) for rule in sorted(PRODUCT_RULES)], "rule string")
    total = spark.read.table(PRODUCT_EXPECTATIONS).groupBy("rule").agg(F.sum("checked_rows").alias("all_checked"), F.sum("failed_rows").alias("all_failed"))
    sizes = [spark.read.table(PRODUCT_STAGE), spark.read.table(PRODUCT_QUARANTINE), history_table(spark, wh, DIM_PRODUCTS)]
    rows = rules.join(total, "rule", "left").join(before, "rule", "left").fillna(0).select(
        F.lit(run).alias("run"),
        "rule",
        (F.col("all_checked") - F.col("checked")).alias("checked_rows"),
        (F.col("all_failed") - F.col("failed")).alias("failed_rows"),
        *[F.lit(rows.count()).cast("long").alias(name) for rows, name in zip(sizes, ("stage_rows", "quarantine_rows", "history_rows"))],
    )
    append_batch(spark, rows.coalesce(1), folder, run)
    spark.catalog.refreshTable(PRODUCT_RUN_LOG)


# ---------------------------------------------------------------- fact

def product_keys(history: DataFrame) -> DataFrame:
    """One row per product the dimension holds; its key is the product id.

    In a history that is the current version.  Without an aggregate below the join, Spark can split
    the orders of a popular product.
    """
    if "is_current" in history.columns:
        return current_versions(history).select(PRODUCT_KEY)
    return history.select(PRODUCT_KEY).distinct()


def resolve_fact_keys(orders: DataFrame, dim_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order row with DimCustomerKey and DimProductKey (NULL when unknown).

    Pass stored dimensions.  Spark splits the orders of a popular key only if the other side of the
    join is read and shuffled, not computed where it is joined.
    """
    resolved = join_resolve_keys(
        orders,
        [
            KeyLookup(dim_customers, CUSTOMER_KEY, CUSTOMER_SK, CUSTOMER_SK),
            KeyLookup(product_keys(products), PRODUCT_KEY, PRODUCT_KEY, PRODUCT_SK),
        ],
    )
    return resolved.select(*orders.columns, CUSTOMER_SK, PRODUCT_SK)


def fact_grains(orders: DataFrame) -> DataFrame:
    """The surviving order row of each (order, customer, product)."""
    return dedup_by_key(orders, FACT_GRAIN, [c for c in FACT_SURVIVOR_ORDER if c in orders.columns])


def fact_rows(orders: DataFrame, dim_customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order, customer, product) grain with resolved dimension keys.

    Rows are shuffled once both to find their customer and to drop repeated grains.  The orders of
    each customer are dealt out in ``CUSTOMER_PARTS`` parts, as one customer may have very many.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(CUSTOMER_PARTS)).cast("int").alias("_part")
    parts = F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))).alias("_part")
    customers = dim_customers.select(CUSTOMER_KEY, CUSTOMER_SK, parts).hint("merge")
    known = orders.select("*", part).join(customers, [CUSTOMER_KEY, "_part"], "left")
    order = [c for c in FACT_SURVIVOR_ORDER if c in orders.columns]
    grains = dedup_by_key(known, [*FACT_GRAIN, "_part"], order)
    resolved = join_resolve_keys(grains, [KeyLookup(product_keys(products), PRODUCT_KEY, PRODUCT_KEY, PRODUCT_SK)])
    return resolved.select(*orders.columns, CUSTOMER_SK, PRODUCT_SK)


def fact_table(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The stored fact, without its partition column; None before the first load."""
    return snapshot(spark, FACT_ORDERS, wh.table_dir("gold", "factorders"), FACT_PARTITION)


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FACT_PARTITION, F.coalesce(utc_month_text("order_date"), F.lit("none")))


def months_of_grains(table: DataFrame, source: DataFrame) -> list[str]:
    """Order months to write again for ``source``: its own, and those where ``table`` holds its grains.

    Only other months than its own are searched, by a hash of the grain.  Two grains with the same
    hash can add a month, which then keeps its rows.
    """
    own = [row[0] for row in source.select(FACT_PARTITION).distinct().collect()]
    grain = F.xxhash64(*FACT_GRAIN).alias("_grain")
    others = table.filter(~F.col(FACT_PARTITION).isin(own)).select(FACT_PARTITION, grain)
    held = others.join(source.select(grain), "_grain", "left_semi").select(FACT_PARTITION).distinct()
    return sorted([*own, *[row[0] for row in held.collect()]]) if own else []


def upsert_fact(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """Add ``rows``, one per grain, and let them replace fact rows of the same grain (NULL = NULL).

    A row stays if the fact holds it in a later state than ``rows``, as when files come out of order.
    Only order months that hold a row of these grains are written again.  An order whose date has
    changed leaves its old month.
    """
    root = wh.table_dir("gold", "factorders")
    table = partitioned_table(spark, FACT_ORDERS, root, FACT_PARTITION)
    if table is None:
        replace_partitions(spark, _by_month(rows), None, FACT_ORDERS, root, FACT_PARTITION)
        return
    source = _by_month(stored(rows, "fact-batch"))
    months = months_of_grains(table, source)
    if not months:
        return
    order = [name for name in FACT_SURVIVOR_ORDER if name in rows.columns and name in table.columns]
    new, old = source.withColumn("_new", F.lit(True)), table.filter(F.col(FACT_PARTITION).isin(months)).withColumn("_new", F.lit(False))
    merged = latest_per_key(new.unionByName(old, allowMissingColumns=True), FACT_GRAIN, [*order, "_new"])
    columns = [name for name in merged.columns if name not in ("_new", FACT_PARTITION)]
    replace_partitions(spark, merged.select(*columns, FACT_PARTITION), months, FACT_ORDERS, root, FACT_PARTITION)


def load_fact(
    spark: SparkSession,
    wh: Warehouse,
    orders: DataFrame,
    dim_customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Create ``gold.factorders`` on first load; afterwards upsert.  Returns the whole fact."""
    upsert_fact(spark, wh, fact_rows(orders, dim_customers, products))
    return fact_table(spark, wh)


def fill_fact_keys(spark: SparkSession, wh: Warehouse, dim_customers: DataFrame, products: DataFrame) -> None:
    """Set missing dimension keys of fact rows whose customer or product is known by now.

    Keys that are set never change, and NULL ids never match.
    """
    fact = fact_table(spark, wh)
    if fact is None:
        return
    open_rows = fact.filter(
        (F.col(CUSTOMER_SK).isNull() & F.col("customer_id").isNotNull()) | (F.col(PRODUCT_SK).isNull() & F.col("product_id").isNotNull())
    ).withColumnsRenamed({CUSTOMER_SK: "_customer", PRODUCT_SK: "_product"})
    found = resolve_fact_keys(open_rows, dim_customers, products)
    news = (F.col("_customer").isNull() & F.col(CUSTOMER_SK).isNotNull()) | (F.col("_product").isNull() & F.col(PRODUCT_SK).isNotNull())
    filled = found.filter(news).withColumns(
        {CUSTOMER_SK: F.coalesce("_customer", CUSTOMER_SK), PRODUCT_SK: F.coalesce("_product", PRODUCT_SK)}
    )
    upsert_fact(spark, wh, filled.select(*fact.columns))


def start_fact_stream(spark: SparkSession, wh: Warehouse, **options: object) -> StreamingQuery:
    """Upsert each micro-batch of silver orders into the fact."""

    def apply(batch: DataFrame, _batch_id: int) -> None:
        load_fact(
            spark, wh, batch, spark.read.table(DIM_CUSTOMERS), history_table(spark, wh, DIM_PRODUCTS)
        )

    source = spark.readStream.options(**options).table(SILVER_ORDERS)
    return start_available(source.writeStream.foreachBatch(apply), wh.checkpoint("gold_factorders"))
