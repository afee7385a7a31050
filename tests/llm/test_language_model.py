from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.llm import language_model as lm


@pytest.mark.parametrize("frequent", [20, 1000])
def test_scores(spark, monkeypatch, frequent):
    # Made-up texts of two vocabularies that never mix, so that a state per vocabulary pays.
    rng = np.random.default_rng(4)
    words = [[f"{n:03d}{side}" for n in range(300)] for side in ("le", "ri")]
    weights = 1 / np.arange(1, 301)
    rows = [(i, " ".join(rng.choice(words[i % 2], 60, p=weights / weights.sum()))) for i in range(700)]
    rows += [(5_000, None), (5_001, ""), (5_002, "Unseen words ONLY"), (5_003, "001le\t001LE " * 20_000), (None, "001ri"), (5_004, "x"), (5_004, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm, "PRIOR", 10.0)  # the texts are few
    got = lm.score_documents(docs).collect()
    assert len(got) == len(rows)

    held_out = {i: crc32(str("" if i is None else i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter()
    for i, text in rows:
        if not held_out[i]:
            counts.update((text or "").lower().split() + ["\n"])
    total = sum(counts.values())
    texts = {i: (text or "").lower().split() + ["\n"] for i, text in rows}
    for r in got:
        tokens = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(tokens), total)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        base = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert abs(r.base_score - base) < 1e-6 * abs(base)
        assert np.isfinite(r.score) and r.score < 0
    unseen = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 700]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.25 * sum(r.n_tokens for r in unseen)
    assert lm.score_documents(docs.limit(0)).count() == 0


def test_probabilities_of_all_one_word_texts_add_up(spark, monkeypatch):
    """In every state, the shares of a symbol's known words and one unknown word add up to one."""
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 4)
    monkeypatch.setattr(lm, "SHARED_SYMBOLS", 5)
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} end{i}") for i in range(50)], "doc_id long, text string")
    texts = docs.select("doc_id", F.lit(False).alias("held_out"), lm.utf8("text").alias("text"))
    counts = lm.stored(lm.word_counts(texts), "counts")
    vocabulary = lm.build_vocabulary(counts)
    encoded = lm.encoded_texts(texts, vocabulary)
    model = lm.train(encoded, vocabulary)
    assert np.allclose(model.emit.sum(axis=0), 1) and np.allclose(model.move.sum(axis=1), 1)
    words = lm.word_factors(encoded, counts, vocabulary, model).collect()
    assert len(words) > 50
    left = {}
    for word, count, *factors in words:
        symbol = lm.shared_symbol(bytes(word))
        share = (count + 1) * np.array(factors) / 10 ** vocabulary.spread[symbol]
        left[symbol] = left.get(symbol, 1 - 1 / 10 ** vocabulary.spread[symbol]) - share
    assert np.allclose(list(left.values()), 0, atol=1e-5)


def test_scores_do_not_depend_on_blocks_and_buckets(spark, monkeypatch):
    """Texts are kept and looked up in blocks, not one by one, and any division gives the same scores."""
    rows = [(i, f"w{i % 7} w{i % 5} end{i} " * (1 + i % 3)) for i in range(200)] + [(2**60 + 1, "w1 end3"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 4)
    few = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    texts = docs.select("doc_id", (F.col("doc_id") % 7 == 2).alias("held_out"), lm.utf8("text").alias("text")).fillna(False)
    vocabulary = lm.build_vocabulary(lm.stored(lm.word_counts(texts), "counts"))
    assert lm.encoded_texts(texts, vocabulary).count() == 2
    monkeypatch.setattr(lm, "BLOCK_BYTES", 500)
    monkeypatch.setattr(lm, "BUCKET_WORDS", 20)
    assert lm.encoded_texts(texts, vocabulary).count() > 10
    many = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    assert few.keys() == many.keys() == {i for i, _ in rows}
    for i, r in few.items():
        assert r[:5] == many[i][:5]
        assert np.allclose(r[5:], many[i][5:], rtol=1e-5)
