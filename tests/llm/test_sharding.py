from collections import Counter

from pyspark.sql import functions as F
from strata.llm import sharding as sh

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def sizes_of(rows):
    out = Counter()
    for r in rows:
        out[r.shard] += len((r.text or "").encode()) + 1
    return out


def test_shards_have_equal_bytes_even_with_a_hot_source(spark):
    # Made-up rows: nearly all of one source, language and length.
    rows = [(i, "x" * (7 if i % 50 else 400), "en", "hot" if i % 9 else f"s{i % 5}", 7 if i % 50 else 400, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for shards in (8, 5, 1):
        out = sh.shard_documents(docs, shards).collect()
        sizes = sizes_of(out)
        assert len(out) == 3000 and set(sizes) == set(range(shards))
        assert max(sizes.values()) - min(sizes.values()) <= 4 * 401
    by_target = sh.assign_shards(docs, sh.DOCUMENT_METADATA, F.octet_length("text") + 1, target_bytes=10_000)
    assert max(sizes_of(by_target.collect()).values()) < 11_000


def test_a_row_repeated_many_times_is_spread(spark):
    rows = [(1, "x" * 99, "en", "s", 99, None)] * 2000 + [(i, "y" * 99, "en", "t", 99, None) for i in range(2000)]
    sizes = sizes_of(sh.shard_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert max(sizes.values()) < 1.2 * min(sizes.values())


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, "a"), (1, None, None, None, None, "a"), (None, "", "en", "s", 0, "b"), (3, "long " * 100_000, "en", "s", 500_000, "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = sh.shard_documents(docs, 8)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == Counter([1, 1, None, 3])
    assert sh.shard_documents(docs.limit(0), 8).count() == 0


def test_manifest_numbers_every_shard_without_gaps(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = sh.document_shards(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
