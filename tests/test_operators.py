"""Operators on small hand-built rows, including NULLs, ties and repeated keys.

All names, emails and values below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import parse_utc_timestamp, utc_year
from strata.functions.text import email_domain, email_problem, full_name, standard_email
from strata.operators.aggregates import latest_per_key, max_key
from strata.operators.keys import assign_surrogate_keys
from strata.operators.quality import PRODUCT_RULES, expect_or_drop, expectation_report, quarantine
from strata.operators.ranking import add_rankings, with_neighbour
from strata.operators.scd import scd1_apply, scd2_history
from strata.operators.upsert import DuplicateSourceKeys, upsert_rows


def test_scalars(spark):
    df = spark.createDataFrame(
        [("a@gmail.com", "Ann", "Lee", "2024-12-31"), ("a@b@c", "Ann", None, "x"), ("a@", None, None, None),
         ("ab", None, None, "2021-01-04T10:00:00Z"), (None, None, None, "2021-02-30")],
        "email string, first string, last string, d string",
    )
    out = df.select(
        email_domain("email").alias("dom"), full_name("first", "last").alias("name"),
        utc_year(parse_utc_timestamp("d")).alias("y"),
    ).collect()
    assert [r.dom for r in out] == ["gmail.com", "b", "", None, None]
    assert [r.name for r in out] == ["Ann Lee", None, None, None, None]
    assert [r.y for r in out] == [2024, None, None, 2021, None]


def test_strict_date_parsing_raises(spark):
    df = spark.createDataFrame([("x",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_utc_timestamp("d", strict=True)).collect()


def test_email_checks(spark):
    df = spark.createDataFrame([(" A@GMAIL.COM ",), ("",), ("ab",), ("a@b@c",), ("a@",), ("@b",), (None,)], "e string")
    out = df.select(standard_email("e").alias("s"), email_problem("e").alias("p")).collect()
    assert [r.s for r in out] == ["a@gmail.com", None, None, None, None, None, None]
    assert [r.p for r in out] == [None, "missing", "no_at", "several_at", "empty_part", "empty_part", "missing"]


def test_rankings_with_ties_and_nulls(spark):
    rows = [("O1", 2024, 50.0), ("O2", 2024, 50.0), ("O3", 2024, 20.0), ("O4", 2024, None), ("O5", None, 1.0)]
    df = spark.createDataFrame(rows, "order_id string, year int, total_amount double").repartition(3)
    out = add_rankings(
        df, ["year"], [F.col("total_amount").desc_nulls_last()], ["total_amount"],
        [F.col("order_id").asc_nulls_last()],
    ).orderBy("order_id").collect()
    assert [(r.flag, r.rank_flag, r.row_flag) for r in out] == [(1, 1, 1), (1, 1, 2), (2, 3, 3), (3, 4, 4), (1, 1, 1)]


def test_rankings_match_window_on_many_partitions(spark):
    from pyspark.sql import Window

    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") % 37).cast("double").alias("v"), F.col("id")
    ).repartition(7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    expected = df.select(
        "id", F.dense_rank().over(w).alias("d"), F.rank().over(w).alias("r"),
        F.row_number().over(w.orderBy(F.col("v").desc(), "id")).alias("n"),
    )
    got = add_rankings(df, ["g"], [F.col("v").desc()], ["v"], [F.col("id").asc()]).select(
        "id", F.col("flag").alias("d"), F.col("rank_flag").alias("r"), F.col("row_flag").alias("n")
    )
    assert sorted(got.collect()) == sorted(expected.collect())


def test_upsert_null_safe_and_replay(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "k string, v int")
    once = upsert_rows(target, source, ["k"])
    assert sorted(once.collect(), key=str) == sorted([("a", 1), ("b", 20), ("c", 30), (None, 40)], key=str)
    twice = upsert_rows(once, source, ["k"])
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
    plain = upsert_rows(target, source, ["k"], null_safe=False)
    assert plain.count() == 5


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int")
    with pytest.raises(DuplicateSourceKeys):
        upsert_rows(target, source, ["k"])


def test_surrogate_keys_independent_of_partitioning(spark):
    df = spark.range(0, 500).select(F.format_string("C%05d", (F.col("id") * 7919) % 500).alias("c"))
    for parts in (1, 5, 13):
        keyed = assign_surrogate_keys(df.repartition(parts), ["c"], 10, "sk").orderBy("c").collect()
        assert [r.sk for r in keyed] == list(range(11, 511))


def test_type1_load(spark):
    L = F.lit(datetime(2025, 1, 1))
    dim = spark.createDataFrame(
        [("C1", "x", 1, datetime(2024, 1, 1)), ("C2", "y", 7, datetime(2024, 1, 1))],
        "customer_id string, city string, sk bigint, update_date timestamp",
    )
    batch = spark.createDataFrame([("C2", "new"), ("C4", "d"), ("C3", "c")], "customer_id string, city string")
    out = {r.customer_id: (r.city, r.sk) for r in scd1_apply(dim, batch, "customer_id", "sk", ["city"], L).collect()}
    assert out == {"C1": ("x", 1), "C2": ("new", 7), "C3": ("c", 8), "C4": ("d", 9)}
    assert max_key(dim, "sk") == 7


def test_type2_late_change_splits_version(spark):
    schema = "k string, seq int, v string, landed int"
    batch1 = [("K", 1, "A", 1), ("K", 3, "A", 1)]
    late = [("K", 2, "B", 2), ("K", 2, "B", 2), ("K", 4, None, 3), (None, 5, "Z", 3), ("K", None, "Z", 3)]
    first = scd2_history(spark.createDataFrame(batch1, schema), ["k"], "seq", ["v"], ["landed"])
    assert [(r.v, r.valid_from, r.valid_to) for r in first.collect()] == [("A", 1, None)]
    full = scd2_history(spark.createDataFrame(batch1 + late, schema), ["k"], "seq", ["v"], ["landed"])
    got = sorted(((r.v, r.valid_from, r.valid_to, r.is_current) for r in full.collect()), key=str)
    assert got == sorted([("A", 1, 2, False), ("B", 2, 3, False), ("A", 3, 4, False), (None, 4, None, True)], key=str)


def test_neighbour_lookup(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, None), ("a", 3, 5.0), ("b", 1, 7.0)], "k string, t int, p double")
    out = with_neighbour(df, ["k"], [F.col("t").asc()], ["p"], -1, "prev_").orderBy("k", "t").collect()
    assert [(r.prev_p, r._has_prev_) for r in out] == [(None, False), (10.0, True), (None, True), (None, False)]


def test_expectations(spark):
    df = spark.createDataFrame([("P1", "x"), (None, "x"), ("P3", None), (None, None)], "product_id string, product_name string")
    assert expect_or_drop(df, PRODUCT_RULES).collect() == [("P1", "x")]
    report = {r.rule: (r.failed_rows, r.checked_rows) for r in expectation_report(df, PRODUCT_RULES).collect()}
    assert report == {"rule1": (2, 4), "rule2": (2, 4)}
    q = sorted(r.failed_rules for r in quarantine(df, PRODUCT_RULES).collect())
    assert q == [["rule1"], ["rule1", "rule2"], ["rule2"]]


def test_latest_per_key_null_lowest(spark):
    df = spark.createDataFrame(
        [("a", None, "f1"), ("a", 5, "f0"), ("a", 5, "f2"), ("b", None, "z")], "k string, u int, f string"
    )
    out = sorted(latest_per_key(df, ["k"], ["u", "f"]).collect())
    assert out == [("a", 5, "f2"), ("b", None, "z")]
