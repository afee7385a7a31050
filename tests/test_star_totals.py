"""All rows are made up for the tests."""

from datetime import datetime

import pytest
from strata.plans import gold
from strata.plans.gold import load_fact
from strata.session import new_run_root
from strata.sources.tables import Warehouse

ORDER = "order_id string, customer_id string, product_id string, order_date timestamp, total_amount double, channel string, landed_at timestamp, source_file string, year int"


def order(n, customer, product, year, amount, landed=1):
    return f"O{n}", customer, product, datetime(year, 5, 1), amount, "web", datetime(2024, 1, landed), "f", year


def test_an_older_record_that_comes_later_replaces_nothing(spark):
    wh = Warehouse(new_run_root(spark, "fact"))
    customers = spark.createDataFrame([("C1", 1)], "customer_id string, DimCustomerKey long")
    products = spark.createDataFrame([("P1",)], "product_id string")
    batches = [[order(1, "C1", "P1", 2021, 5.0, 3), order(2, None, "P1", 2021, 1.0, 3)], [order(1, "C1", "P1", 2022, 4.0, 2), order(2, None, "P1", 2021, 2.0, 4)]]
    for batch in batches:
        fact = load_fact(spark, wh, spark.createDataFrame(batch, ORDER), customers, products)
    assert {r.order_id: (r.total_amount, r.year) for r in fact.collect()} == {"O1": (5.0, 2021), "O2": (2.0, 2021)}


def test_first_load_of_the_fact_is_written_once(spark, monkeypatch):
    monkeypatch.setattr(gold, "stored", lambda rows, name: pytest.fail("the rows were stored before they were written"))
    wh = Warehouse(new_run_root(spark, "fact"))
    customers = spark.createDataFrame([("C1", 1)], "customer_id string, DimCustomerKey long")
    products = spark.createDataFrame([("P1",)], "product_id string")
    fact = load_fact(spark, wh, spark.createDataFrame([order(1, "C1", "P1", 2021, 5.0), order(2, "C2", None, 2022, 1.0)], ORDER), customers, products)
    assert {(r.order_id, r.DimCustomerKey, r.DimProductKey) for r in fact.collect()} == {("O1", 1, "P1"), ("O2", None, None)}
