"""Stored type 2 histories, compared with histories computed from all changes at once."""

import random
from datetime import datetime, timedelta

import pytest
from compare import rows_of
from strata.plans import history as h
from strata.session import new_run_root
from strata.sources.tables import Warehouse

CHANGE = "k string, at timestamp, v string, landed int"
PRICES = h.History("gold.prices", "k", "at", ["v"], ["landed", "v"])


def changes(seed, keys, count, landed):
    rng, start = random.Random(seed), datetime(2024, 1, 1)
    at = lambda: None if rng.random() < 0.05 else start + timedelta(hours=rng.randrange(40))
    return [(rng.choice(keys), at(), rng.choice(["a", "b", None]), landed) for _ in range(count)]


def test_batches_give_the_history_of_all_changes(spark, monkeypatch):
    """Late, repeated and NULL changes in batches, while the log gets more buckets."""
    monkeypatch.setattr(h, "BUCKET_ROWS", 20)
    wh, keys, landed = Warehouse(new_run_root(spark, "wh")), [None, *map(str, range(60))], []
    counts = []
    for number, size in enumerate((0, 30, 30, 400, 5, 0)):
        batch = changes(number, keys, size, number)
        landed += batch
        rows = spark.createDataFrame(batch, CHANGE)
        if number == 0:
            h.declare_history(spark, wh, PRICES.table, PRICES.versions(rows).schema)
        for _ in range(1 + number % 2):  # some batches are replayed
            h.apply_changes(spark, wh, PRICES, rows)
        expected = PRICES.versions(spark.createDataFrame(landed, CHANGE))
        assert rows_of(h.history_table(spark, wh, PRICES.table).collect()) == rows_of(expected.collect())
        counts.append(h.bucket_count(spark, wh, PRICES.table))
    assert counts[0] == 0 and counts[1] < counts[3] == counts[5]
    assert rows_of(spark.read.table(PRICES.table).drop(h.BUCKET).collect()) == rows_of(expected.collect())


@pytest.mark.parametrize("stop", range(4))
def test_applying_a_batch_again_completes_a_stopped_run(spark, monkeypatch, stop):
    """Stop before each time a table is stored: first load, then a batch that adds buckets."""
    monkeypatch.setattr(h, "BUCKET_ROWS", 10)
    wh, left = Warehouse(new_run_root(spark, "wh")), [stop]
    batches = [changes(n, list(map(str, range(30))), size, n) for n, size in enumerate((20, 300))]
    create = h.create_partitions

    def stopping(*args):
        left[0] -= 1
        if left[0] == -1:
            raise InterruptedError
        create(*args)

    monkeypatch.setattr(h, "create_partitions", stopping)
    for batch in batches:
        rows = spark.createDataFrame(batch, CHANGE)
        try:
            h.apply_changes(spark, wh, PRICES, rows)
        except InterruptedError:
            h.apply_changes(spark, wh, PRICES, rows)
    assert left[0] < 0
    expected = PRICES.versions(spark.createDataFrame(sum(batches, []), CHANGE))
    assert rows_of(h.history_table(spark, wh, PRICES.table).collect()) == rows_of(expected.collect())
