from collections import Counter

from strata.llm import mixing

SCHEMA = "doc_id long, text string, source string, copy string"


def test_sources_reach_their_weights(spark):
    # Made-up documents of three sources, one of them with most of the rows.
    rows = [(i, f"{i:06d}", "large" if i % 10 else ("small" if i % 20 else None), None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("large", 1.0), ("small", 2.0), (None, 1.0)], "source string, weight double")
    out = mixing.mix_sources(docs, weights)
    got = out.collect()
    share = Counter(r.source for r in got)
    assert abs(len(got) - 20_000) < 800
    assert abs(share["large"] - 5_000) < 400 and abs(share["small"] - 10_000) < 700 and abs(share[None] - 5_000) < 500
    copies = Counter(r.doc_id for r in got)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in mixing.mix_sources(docs.repartition(7), weights).collect()) == copies
    # Poisson with mean 10 * 0.25 / 0.05 / 10 = 10 copies: mean equals variance.
    small = [copies[i] for i in range(0, 20_000) if i % 10 == 0 and i % 20]
    mean = sum(small) / len(small)
    assert abs(sum((n - mean) ** 2 for n in small) / len(small) / mean - 1) < 0.2


def test_order_is_shuffled_and_odd_rows_pass(spark):
    rows = [(i, "text", "s", None) for i in range(1000)] + [(None, None, None, None)] * 3
    got = [r.doc_id for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect() if r.doc_id is not None]
    ascending = sum(a < b for a, b in zip(got, got[1:]))
    assert 0.4 < ascending / len(got) < 0.6
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    only = spark.createDataFrame([("other", 1.0)], "source string, weight double")
    assert mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), only).count() == 0
