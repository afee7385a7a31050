"""Joins and subtotals keep one row where a long validity or many levels would multiply it.

All ids and values are made up for the tests.
"""

from datetime import datetime

from compare import rows_of
from pyspark.sql import functions as F

from strata.operators.ranking import with_neighbour
from strata.operators.versions import join_valid_version
from strata.plans.gold import fact_rows, months_of_grains, resolve_fact_keys
from strata.queries.facts import distinct_in_cube


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_valid_versions_are_joined_once(spark):
    history = [("a", datetime(1000, 1, 1), datetime(2020, 1, 1), "x"), ("a", datetime(2020, 1, 1), None, "y")]
    versions = spark.createDataFrame(history, "k string, valid_from timestamp, valid_to timestamp, v string")
    lines = [("a", datetime(2019, 12, 31)), ("a", datetime(2020, 1, 1)), ("a", datetime(999, 1, 1)), ("b", datetime(2021, 1, 1)), (None, None)]
    rows = spark.createDataFrame(lines, "k string, at timestamp")
    found = join_valid_version(rows, versions, "k", "at", {"v": "value"})
    assert rows_of(found.select("k", "value").collect()) == rows_of([("a", "x"), ("a", "y"), ("a", None), ("b", None), (None, None)])
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_keys_are_counted_once_in_every_subtotal(spark):
    lines = [("o1", 2024, "s", None), ("o1", 2024, "s", None), ("o1", 2024, "t", None), ("o2", None, "s", "c"), (None, 2024, "s", "c")]
    rows = spark.createDataFrame(lines, "order_id string, year int, state string, category string")
    found = distinct_in_cube(rows, "order_id")
    expected = rows.cube("year", "state", "category").agg(
        *[(F.grouping(c) == 1).alias(f"all_{c}") for c in ("year", "state", "category")], F.count_distinct("order_id").alias("n")
    ).filter("n > 0").select("all_year", "all_state", "all_category", "year", "state", "category", "n")
    assert rows_of(found.collect()) == rows_of(expected.collect())
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_histories_are_not_broadcast(spark):
    changes = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, n int, v string")
    before = with_neighbour(changes, ["k"], [F.col("n").asc()], ["v"], -1, "prev_")
    assert rows_of(before.select("k", "n", "prev_v").collect()) == rows_of([("a", 1, None), ("a", 2, "x"), ("b", 1, None)])
    versions = changes.select("k", F.timestamp_seconds("n").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "v").filter("n = 1")
    placed = join_valid_version(changes.select("k", F.timestamp_seconds("n").alias("at")), versions, "k", "at", {"v": "value"})
    assert rows_of(placed.select("k", "value").collect()) == rows_of([("a", "x"), ("a", "x"), ("b", "z")])
    assert "SortMergeJoin" in executed_plan(before) and "SortMergeJoin" in executed_plan(placed)
    assert "BroadcastHashJoin" not in executed_plan(placed)


def test_only_other_months_are_searched_for_grains(spark, tmp_path):
    lines = [("o1", "c", None, "2024-01"), ("o2", "c", "p", "2024-02"), ("o3", None, "p", "2024-03"), ("o4", "c", "p", "2024-04")]
    columns = "order_id string, customer_id string, product_id string, order_month string"
    spark.createDataFrame(lines, columns).write.partitionBy("order_month").parquet(str(tmp_path / "fact"))
    fact = spark.read.schema(columns).parquet(str(tmp_path / "fact"))
    moved = spark.createDataFrame([("o1", "c", None, "2024-02"), ("o3", None, "p", "2024-02"), ("o5", "c", "p", "2024-05")], columns)
    assert months_of_grains(fact, moved) == ["2024-01", "2024-02", "2024-03", "2024-05"]
    assert months_of_grains(fact, moved.limit(0)) == []


def test_orders_of_a_popular_product_are_split(spark):
    orders = spark.range(40_000).select(
        F.col("id").cast("string").alias("order_id"), F.lit("c1").alias("customer_id"), F.when(F.col("id") % 10 > 0, "p1").otherwise(F.concat(F.lit("p"), "id")).alias("product_id")
    )
    customers = spark.createDataFrame([("c1", 7)], "customer_id string, DimCustomerKey long")
    products = spark.createDataFrame([("p1", True), ("p1", False), ("p10", True)], "product_id string, is_current boolean")
    sizes = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        found = resolve_fact_keys(orders.repartition(8), customers, products)
        counts = found.groupBy("DimCustomerKey", "DimProductKey").count()
        assert rows_of(counts.collect()) == rows_of([(7, "p1", 36_000), (7, "p10", 1), (7, None, 3_999)])
        assert "SortMergeJoin(skew=true) [product_id" in executed_plan(found)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_orders_are_shuffled_once_for_their_customer_and_their_copies(spark):
    lines = [("o1", "c1", "p1", 1.0), ("o1", "c1", "p1", 2.0), ("o1", "c1", None, 3.0), ("o2", None, "p1", 4.0), ("o2", None, "p1", 4.0), ("o3", "c2", "p2", None)]
    orders = spark.createDataFrame(lines, "order_id string, customer_id string, product_id string, total_amount double")
    customers = spark.createDataFrame([("c1", 7), ("c3", 8)], "customer_id string, DimCustomerKey long")
    products = spark.createDataFrame([("p1", True)], "product_id string, is_current boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = fact_rows(orders, customers, products)
        expected = [("o1", "c1", "p1", 2.0, 7, "p1"), ("o1", "c1", None, 3.0, 7, None), ("o2", None, "p1", 4.0, None, "p1"), ("o3", "c2", "p2", None, None, None)]
        assert rows_of(found.collect()) == rows_of(expected)
        # Orders and customers by customer, then orders and products by product.
        plan = executed_plan(found).split("Initial Plan")[-1]
        assert plan.count("Exchange hashpartitioning") == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
