"""Ingestion of landed files: faults, new columns, replays, and the warehouse run by run.

All files are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from strata.plans.warehouse import run_bronze, run_silver
from strata.session import new_run_root
from strata.sources.ingest import Dataset, agreeing_files, land_files
from strata.sources.schema_tracking import load_schema
from strata.sources.tables import Warehouse

LANDED = datetime(2024, 1, 5)
ORDER = "order_id string, customer_id string, product_id string, order_date string, total_amount double, channel string, landed_at timestamp, source_file string"
CUSTOMER = "customer_id string, first_name string, last_name string, email string, city string, state string, updated_at timestamp, landed_at timestamp, source_file string"
PRODUCT = "product_id string, product_name string, brand string, category string, price double, updated_at timestamp, landed_at timestamp, source_file string"


def order(n, customer="C1", product="P1", date="2024-01-01", amount=5.0):
    return f"O{n}", customer, product, date, amount, "web", LANDED, "f"


@pytest.fixture
def landing(spark):
    root = new_run_root(spark, "landing")

    def put(name, rows, schema, change=lambda df: df):
        change(spark.createDataFrame(rows, schema)).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

    return root, put


def orders_in(spark, root):
    return Dataset("orders", f"{root}/*.parquet/*.parquet")


def test_files_with_and_without_a_column_in_one_batch(spark, landing):
    root, put = landing
    put("a", [order(1)], ORDER, lambda df: df.drop("channel"))
    put("b", [order(2)], ORDER)
    put("c", [order(3, amount=None), order(4)], ORDER, lambda df: df.withColumn("total_amount", F.coalesce(F.col("total_amount").cast("string"), F.lit("n/a"))))
    wh = Warehouse(new_run_root(spark, "wh"))
    run_bronze(spark, wh, [orders_in(spark, root)])
    rows = {r.order_id: (r.channel, r.total_amount, r._rescued_data) for r in spark.read.table("bronze.orders").collect()}
    assert rows == {"O1": (None, 5.0, None), "O2": ("web", 5.0, None), "O3": ("web", None, '{"total_amount":"n/a"}'), "O4": ("web", 5.0, None)}
    assert spark.read.table("bronze.orders").columns[:-1] == [part.split()[0] for part in ORDER.split(", ")]


def test_later_files_land_after_a_mistyped_one_and_new_columns_are_found(spark, landing):
    root, put = landing
    wh, ds = Warehouse(new_run_root(spark, "wh")), orders_in(spark, root)
    put("a", [order(1)], ORDER)
    run_bronze(spark, wh, [ds])
    put("b", [order(2)], ORDER, lambda df: df.withColumn("total_amount", F.lit("much")))
    run_bronze(spark, wh, [ds])
    put("c", [order(3)], ORDER, lambda df: df.withColumn("note", F.lit("new")))
    for _ in range(2):
        run_bronze(spark, wh, [ds])
        run_silver(spark, wh, ["orders"])
    assert sorted((r.order_id, r.note) for r in spark.read.table("silver.orders_silver").collect()) == [("O1", None), ("O2", None), ("O3", "new")]
    assert "note" in load_schema(spark, wh.schema_dir("orders")).names


def test_replayed_batch_adds_nothing(spark, landing):
    root, put = landing
    put("a", [order(1)], ORDER)
    wh, ds = Warehouse(new_run_root(spark, "wh")), orders_in(spark, root)
    run_bronze(spark, wh, [ds])
    run_silver(spark, wh, ["orders"])
    files = spark.read.format("binaryFile").load(ds.source).select("path").collect()
    land_files(spark, ds, wh, [f.path for f in files], 0)
    run_silver(spark, wh, ["orders"])
    assert spark.read.table("bronze.orders").count() == spark.read.table("silver.orders_silver").count() == 1


def test_agreeing_files_share_a_group(spark, landing):
    root, put = landing
    for n in range(6):
        put(f"f{n}", [order(n)], ORDER, lambda df, n=n: df.withColumn("total_amount", F.lit("5")) if n % 2 else df.drop("channel"))
    paths = sorted(f.path for f in spark.read.format("binaryFile").load(f"{root}/*.parquet/*.parquet").select("path").collect())
    groups = agreeing_files(spark, paths, "parquet")
    assert [len(files) for _, files in groups] == [3, 3]


def test_no_value_changes_without_a_rescue(spark, landing):
    """Whole amounts first; later ones with fractions do not fit the tracked type."""
    root, put = landing
    wh, ds = Warehouse(new_run_root(spark, "wh")), orders_in(spark, root)
    put("a", [order(1, amount=7.0)], ORDER, lambda df: df.withColumn("total_amount", F.col("total_amount").cast("int")))
    run_bronze(spark, wh, [ds])
    put("b", [order(2, amount=7.75), order(3, amount=8.0), order(4, amount=1e12), order(5, amount=None)], ORDER)
    run_bronze(spark, wh, [ds])
    rows = {r.order_id: (r.total_amount, r._rescued_data) for r in spark.read.table("bronze.orders").collect()}
    assert rows == {
        "O1": (7, None),
        "O2": (None, '{"total_amount":"7.75"}'),
        "O3": (8, None),
        "O4": (None, '{"total_amount":"1.0E12"}'),
        "O5": (None, None),
    }


def test_column_names_match_regardless_of_case(spark, landing):
    root, put = landing
    wh, ds = Warehouse(new_run_root(spark, "wh")), orders_in(spark, root)
    put("a", [order(1)], ORDER)
    run_bronze(spark, wh, [ds])
    put("b", [order(2, amount=6.0)], ORDER, lambda df: df.withColumnRenamed("total_amount", "Total_Amount"))
    run_bronze(spark, wh, [ds])
    put("c", [order(3, amount=7.0)], ORDER)
    put("d", [order(4, amount=8.0)], ORDER, lambda df: df.withColumnRenamed("total_amount", "TOTAL_AMOUNT"))
    run_bronze(spark, wh, [ds])
    bronze = spark.read.table("bronze.orders")
    assert {r.order_id: r.total_amount for r in bronze.collect()} == {"O1": 5.0, "O2": 6.0, "O3": 7.0, "O4": 8.0}
    assert bronze.columns[:-1] == [part.split()[0] for part in ORDER.split(", ")]
