"""Quality rules: keep documents whose n-grams look more like trusted text than raw text.

Two multinomials over hashed one- and two-word n-grams are counted over all documents: one of
the trusted documents, one of the whole corpus.  A document's score is the mean log ratio of
its n-grams under the two.  The raw counts are scaled to the size of the trusted text, and
both get the same pseudo-count, so an n-gram too rare to judge scores about 0.

A document is kept if it passes the length and repetition rules and its score reaches a
threshold, which is the score that nearly all trusted documents reach.  The same threshold
holds for every document, so a verdict does not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored, utf8

#: Half of the buckets hold single words, half hold word pairs.
BUCKETS = 1 << 18
#: Added to each bucket of both models.  Single pairs say little, so only frequent ones count.
WORD_PSEUDO_COUNT = 5.0
PAIR_PSEUDO_COUNT = 1000.0
#: Share of the trusted documents that may score below the threshold.
TRUSTED_BELOW = 0.005
#: The trusted model is counted over at most so many labelled documents, chosen by a hash of
#: their id.  The raw model, the threshold and the scores always cover every document.
MAX_TRUSTED = 100_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Characters that junk text is full of.
SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")

MEASURES = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "base_failed:boolean,score:double>"
)


class WordCodes(dict):
    """CRC-32 of each word, remembered while the memory stays small."""

    def __missing__(self, word: bytes) -> int:
        code = crc32(word)
        if len(self) < 500_000:
            self[word] = code
        return code


def ngram_buckets(codes: np.ndarray) -> np.ndarray:
    """Buckets of all single words, then of all word pairs, of one text."""
    half = BUCKETS // 2
    pairs = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(33)
    return np.concatenate([codes % half, half + pairs % half]).astype(np.int64)


def word_codes(words: list[bytes], known: WordCodes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def text_buckets(text: bytes, known: WordCodes) -> np.ndarray:
    """N-gram buckets of a text, without regard to case."""
    return ngram_buckets(word_codes(text.lower().split(), known))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    raw, trusted, known = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64), WordCodes()
    for batch in batches:
        for text, is_trusted in zip(batch["text"], batch["trusted"]):
            found = text_buckets(text, known)
            np.add.at(raw, found, 1)
            if is_trusted:
                np.add.at(trusted, found, 1)
    filled = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": filled, "raw": raw[filled], "trusted": trusted[filled]})


def train_log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw probability for every bucket.

    ``docs`` has ``text`` and the boolean ``trusted``.  The result has ``BUCKETS`` entries,
    whatever the size of the corpus.  Without any trusted text all ratios are 0.
    """
    narrow = docs.select(utf8("text").alias("text"), F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = (
        narrow.mapInPandas(_count, "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], trusted[counts["bucket"]] = counts["raw"], counts["trusted"]
    if not trusted.sum():
        return np.zeros(BUCKETS)
    expected = raw * (trusted.sum() / raw.sum())
    pseudo = np.repeat([WORD_PSEUDO_COUNT, PAIR_PSEUDO_COUNT], BUCKETS // 2)
    return np.log((trusted + pseudo) / (expected + pseudo))


def repeated_window_words(codes: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(codes) < 4:
        return 0
    windows = (codes[:-2] << np.uint64(32) | codes[1:-1]) * np.uint64(0x9E3779B97F4A7C15) ^ codes[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(codes), bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    covered[at] = covered[at + 1] = covered[at + 2] = True
    return int(covered.sum())


def judge_text(text: bytes, ratios: np.ndarray, known: WordCodes) -> dict:
    """The fields of ``MEASURES`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    spaces = len(text) - sum(map(len, words))
    repeated = repeated_window_words(word_codes(words, known))
    score = float(ratios[text_buckets(text, known)].mean()) if words else 0.0
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(text.decode("utf-8", "replace")) - spaces,
        "n_symbols": sum(text.count(symbol) for symbol in SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "score": score,
    }


def quality_measures(spark: SparkSession, text: str | Column, ratios: np.ndarray) -> Column:
    """Measures and score of each text, as a struct with the fields of ``MEASURES``.

    NULL and empty texts have no words and fail the length rule.
    """
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordCodes()
        for texts in batches:
            found = [judge_text(text, shared.value, known) for text in texts]
            yield pd.DataFrame(found, columns=list(judge_text(b"", shared.value, known)))

    return measures(utf8(text))


def score_threshold(trusted: DataFrame) -> float:
    """The score that all but ``TRUSTED_BELOW`` of the trusted documents reach.

    ``trusted`` has the ``score`` and ``base_failed`` of all of them; without any the threshold is
    0.  Texts that fail the other rules do not count.
    """
    judged = F.when(~F.col("base_failed"), F.col("score"))
    return trusted.agg(F.percentile_approx(judged, TRUSTED_BELOW, 100_000)).first()[0] or 0.0


def is_kept(threshold: float) -> Column:
    """The verdict on a document with the columns ``score`` and ``base_failed``."""
    return ~F.col("base_failed") & (F.col("score") >= threshold)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good and not toxic."""
    return labels.filter("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()


def with_trust(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts, with ``trusted`` for at most ``MAX_TRUSTED`` of the trusted ones, to count n-grams."""
    chosen = trusted_ids(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED).withColumn("trusted", F.lit(True))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules and the score let pass.

    Every text is scored once.  The threshold is taken from the scores alone.
    """
    ratios = train_log_ratios(with_trust(docs, labels))
    measures = quality_measures(docs.sparkSession, "text", ratios)
    scored = stored(docs.select(F.struct("*").alias("row"), measures.alias("found")), "scored-documents")
    scores = scored.select("row.doc_id", "found.score", "found.base_failed")
    threshold = score_threshold(scores.join(trusted_ids(labels), "doc_id"))
    return scored.select("row", "found.score", "found.base_failed").filter(is_kept(threshold)).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    measures = quality_measures(spark, "text", train_log_ratios(with_trust(docs, labels)))
    found = stored(docs.select("doc_id", measures.alias("found")).select("doc_id", "found.*"), "document-scores")
    threshold = score_threshold(found.join(trusted_ids(labels), "doc_id"))
    return found.select(*[name for name in found.columns if name != "score"], is_kept(threshold).alias("kept"), "score")
