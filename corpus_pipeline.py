"""From raw documents to shards of training text, in five stages.

Each stage is a function of (spark, docs, folder).  It works on all documents that the stage
before it kept and returns them with the same columns; the last one adds ``shard``.  ``folder``
holds the tables ``labels`` and ``benchmark``, which tell good texts and test items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, mixing, quality_ratio, sharding, simhash
from strata.llm.common import read_table, stored

#: Text that one shard should hold at most, so that shards do not grow with the corpus.
SHARD_BYTES = 1 << 28


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike trusted text."""
    return quality_ratio.keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a test item."""
    items = decontamination.question_and_answer(read_table(spark, folder, "benchmark"))
    return docs.filter(F.size(decontamination.leaks_in("text", items)) == 0)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until every source has the same share of the text."""
    return mixing.mix_sources(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Split the documents into shards of nearly equal size: eight, or more for a large corpus."""
    return sharding.shard_documents(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
