import numpy as np
from pyspark.sql import functions as F
from strata.llm import importance_sampling as sampling
from strata.llm.quality_ratio import BUCKETS, train_log_ratios


def test_sample_prefers_target_text(spark):
    # Made-up texts: a third of them junk, a few good ones labelled.
    good, junk = "rain fell on the old town and the market closed early ", "buy$$ now%% cheap## pills!! "
    rows = [(i, (good if i % 3 else junk) * (1 + i % 5), bool(i % 3 and i % 4)) for i in range(3_000)]
    docs = spark.createDataFrame(rows + [(None, None, None), (9_999, "", None)], "doc_id long, text string, trusted boolean")
    drawn = [r.doc_id for r in sampling.resample(docs, train_log_ratios(docs), 1_500).collect()]
    assert len(drawn) == 1_500 and sum(1 for i in drawn if i is not None and i % 3 == 0) < 15


def test_equal_weights_give_a_uniform_sample(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    drawn = [r.doc_id for r in sampling.resample(docs, np.zeros(BUCKETS), 5_000).collect()]
    assert len(set(drawn)) == 5_000 and abs(np.mean(drawn) - 10_000) < 300
    noise = docs.select(F.avg(sampling.gumbel_noise(1, "doc_id")), F.var_samp(sampling.gumbel_noise(1, "doc_id"))).first()
    assert abs(noise[0] - 0.5772) < 0.04 and abs(noise[1] - np.pi**2 / 6) < 0.1
    assert sampling.resample(docs.limit(0), np.zeros(BUCKETS), 5).count() == 0
