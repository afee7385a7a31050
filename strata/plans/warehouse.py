"""The whole warehouse as one application: bronze, silver, dimensions, then the fact.

Every step is a stream that processes what is new since the previous run and stops, so the
same entry point serves the first run, later runs as files arrive, and reruns with nothing
new (which change no table).  Steps run in dependency order and every stream is awaited
before the next step starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans import gold, silver
from strata.plans.history import history_table
from strata.sources.ingest import Dataset, register_bronze, start_ingest
from strata.sources.schema_tracking import load_schema
from strata.sources.tables import Warehouse, ensure_databases, list_tables, table_location
from strata.streaming.runner import await_all, start_available

DATASETS = ("orders", "customers", "products", "regions")


def landed_datasets(landing_dir: str, names: Sequence[str] = ("orders",), pattern: str = "raw_{name}*.parquet") -> list[Dataset]:
    """Datasets whose files land in ``landing_dir`` under a name pattern.

    With one name and no list, orders is the dataset ingested.
    """
    return [Dataset(n.lower(), f"{landing_dir}/{pattern.format(name=n.lower())}") for n in names]


def run_bronze(spark: SparkSession, wh: Warehouse, datasets: Sequence[Dataset]) -> list[str]:
    """Land new files of every dataset, each with its own folders; wait for all of them."""
    ensure_databases(spark)
    queries = [start_ingest(spark, ds, wh) for ds in datasets]
    await_all(queries)
    for ds in datasets:
        if load_schema(spark, wh.schema_dir(ds.name)):
            register_bronze(spark, ds.name, wh)
    return [f"bronze.{ds.name}" for ds in datasets]


def run_silver(spark: SparkSession, wh: Warehouse, datasets: Sequence[str]) -> list[str]:
    queries = [
        silver.start_silver_stream(spark, wh, d, silver.silver_transform(spark, wh, d))
        for d in datasets
        if d != "regions"
    ]
    await_all(queries)
    names = [silver.register_silver(spark, wh, d) for d in datasets if d != "regions"]
    if "regions" in datasets:
        names.append(silver.refresh_silver_regions(spark, wh))
    return names


def _silver_schema(spark: SparkSession, wh: Warehouse, name: str):
    return spark.read.table(f"silver.{name}").schema


def start_customer_dimension(spark: SparkSession, wh: Warehouse, load_time: Column) -> StreamingQuery:
    """Each micro-batch of new silver customers is one type 1 load at ``load_time``."""
    source = spark.readStream.schema(_silver_schema(spark, wh, "customers_silver")).parquet(
        wh.table_dir("silver", "customers_silver")
    )
    writer = source.writeStream.foreachBatch(
        lambda df, _id: gold.load_customer_dimension(spark, wh, df, load_time)
    )
    return start_available(writer, wh.checkpoint("gold_dimcustomers"))


def run_gold(spark: SparkSession, wh: Warehouse, load_time: Column) -> list[str]:
    await_all([start_customer_dimension(spark, wh, load_time)])
    gold.run_products(spark, wh)
    await_all([gold.start_fact_stream(spark, wh)])
    # Orders may have arrived before their customer or product.
    gold.fill_fact_keys(spark, wh, spark.read.table(gold.DIM_CUSTOMERS), history_table(spark, wh, gold.DIM_PRODUCTS))
    return [gold.DIM_CUSTOMERS, gold.PRODUCT_STAGE, gold.DIM_PRODUCTS, gold.FACT_ORDERS]


def run_warehouse(
    spark: SparkSession, wh: Warehouse, datasets: Sequence[Dataset], load_time: Column
) -> DataFrame:
    """One run of the whole warehouse; returns (layer, table_name, row_count) per table."""
    bronze_names = run_bronze(spark, wh, datasets)
    silver_names = run_silver(spark, wh, [ds.name for ds in datasets])
    gold_names = run_gold(spark, wh, load_time)
    return table_counts(spark, bronze_names + silver_names + gold_names)


def table_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    rows = []
    for name in names:
        layer, table = name.split(".")
        spark.catalog.refreshTable(name)
        rows.append((layer, table.lower(), spark.read.table(name).count()))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def warehouse_gold_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Tables of the gold database that this warehouse wrote."""
    tables = list_tables(spark, "gold").collect()
    mine = [
        (r["namespace"], r["table_name"])
        for r in tables
        if (table_location(spark, f"gold.{r['table_name']}") or "").replace("file:", "").startswith(
            wh.root.replace("file:", "")
        )
    ]
    return spark.createDataFrame(mine, "namespace string, table_name string")
