from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

#: Columns whose names the operators also use, besides those of the table.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string, copy int, shard string, text_hash long"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up tables: good texts, junk, near copies, leaked test items and odd rows."""
    rng = np.random.default_rng(8)
    good, junk = [f"word{n}" for n in range(400)], [f"spam{n}$$$" for n in range(50)]
    item = "which of these rivers flows through the old capital before it reaches the northern sea the answer is the third one"

    def text(words, n=120):
        return " ".join(rng.choice(words, n))

    rows, labels = [], []
    for i in range(300):
        rows.append((i, text(junk if i % 10 == 0 else good)))
        labels.append((i, int(i % 10 > 0), 0))
    rows += [(1000 + i, rows[i][1]) for i in (1, 2, 3)]  # exact copies
    rows.append((1010, rows[4][1] + " added"))  # a near copy
    rows += [(1020, f"{text(good)} {item} {text(good)}"), (1021, None), (1022, ""), (None, text(good)), (None, text(good)), (5, rows[5][1])]
    full = [(i, t, "en", f"s{(i or 0) % 3}" if i != 7 else None, len(t or ""), "r", "k", 1, "s", 2) for i, t in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_the_right_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")]
        kept.append(Counter(r.doc_id for r in docs.collect()))
    good = Counter([i for i in range(300) if i % 10] + [None, None])
    expected = good + Counter([1001, 1002, 1003, 1010, 1020, 5])
    # The lowest of the trusted documents fall below the threshold.
    assert kept[0] <= expected and (expected - kept[0]).total() <= 4
    assert kept[1] <= good + Counter([1010, 1020]) and (kept[0] - kept[1]).total() in (4, 5)
    assert kept[2] == kept[1] - Counter([1020])
    assert docs.filter("row = 'r' and kept = 'k' and copy = 1 and text_hash = 2").count() == docs.count()


def test_a_larger_corpus_gets_more_shards(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
    monkeypatch.setattr(corpus_pipeline, "SHARD_BYTES", total // 11 + 1)
    assert corpus_pipeline.shards(spark, docs, folder).select("shard").distinct().count() == 11


def test_whole_run_and_empty_tables(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    sizes = [r[0] for r in out.groupBy("shard").agg(F.sum(F.octet_length("text") + 1)).select(F.col("sum((octet_length(text) + 1))")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
        assert empty.count() == 0
