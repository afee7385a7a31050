"""Language-model scores from a hidden Markov model.

Latent states emit words.  The most frequent words, and the end of a text, are symbols that
every task holds.  Rarer words share symbols by their endings while the states are trained.  How
often each state emits every single one of them is then summed into a table, whose size grows with
the corpus, and joined to blocks of the texts that are scored.

Training repeats Baum-Welch steps over all training texts.  Tasks compute the expected counts
of their texts, Spark adds them up by symbol, and the driver turns the sums, whose size is
fixed, into the next model.  Scoring runs the scaled forward recursion over whole texts and
gives their exact probability under the model.

A smoothed single-word model over the same training texts serves as a baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Shared, read_table, small_batches, stored, utf8
from strata.llm.markov import Model, cut, expected_counts, forward

STATES = 4
TRAINING_STEPS = 5
#: Words with a symbol of their own, at most.
FREQUENT_WORDS = 1 << 16
#: Symbols that rarer words share.
SHARED_SYMBOLS = 1 << 12
#: Letters at the end of a rare word, in bytes, that choose its symbol.
ENDING = 3
#: Expected count that each state's emissions take over from the corpus average.
PRIOR = 1000.0
#: Part of a rarer word's count that each state takes from its own texts, not from all.
OWN_SHARE = 0.8
#: Bytes of text that are worked on together.
BLOCK_BYTES = 6_000_000
#: Words that blocks of texts look up in one bucket, on average.
BUCKET_WORDS = 500_000
#: Ends every text.  No word contains a newline.
END = b"\n"


def shared_symbol(word: bytes) -> int:
    return crc32(word[-ENDING:]) % SHARED_SYMBOLS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter({END: len(batch)})
        for text in batch["text"].to_pylist():
            counts.update(text.lower().split())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Count of every word, and of ``END``, in the ``text`` bytes of all rows."""
    return texts.select("text").mapInArrow(_count_words, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """What scoring needs to know of the training counts; its size has a fixed bound."""

    tokens: int
    types: int
    symbols: dict[bytes, int]  # of the frequent words
    counts: np.ndarray  # training count of each symbol
    spread: np.ndarray  # log10 of what a word's count + 1 is divided by within its symbol


def frequent_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, down to a count at which at most ``FREQUENT_WORDS`` are left."""
    level = F.floor(8 * F.log2("count")).alias("level")
    levels = counts.filter(F.col("word") != END).groupBy(level).count().toPandas().sort_values("level", ascending=False)
    fitting = levels[levels["count"].cumsum() < FREQUENT_WORDS]["level"]
    least = int(fitting.min()) if len(fitting) else 1 << 20
    return counts.withColumn("frequent", (level >= least) | (F.col("word") == END))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    marked = frequent_words(counts)
    own = marked.filter("frequent").select("word", "count").toPandas().sort_values(["count", "word"], ascending=[False, True])

    @F.pandas_udf("int")
    def symbol(words: pd.Series) -> pd.Series:
        return words.map(shared_symbol).astype("int32")

    by_symbol = marked.filter("not frequent").groupBy(symbol("word").alias("symbol"))
    shared = by_symbol.agg(F.sum("count").alias("tokens"), F.count("*").alias("types")).toPandas()
    symbols = dict(zip(own["word"], range(SHARED_SYMBOLS, SHARED_SYMBOLS + len(own))))
    symbols.setdefault(END, SHARED_SYMBOLS + len(own))
    size = SHARED_SYMBOLS + len(symbols)
    totals, spread = np.zeros(size), np.zeros(size)
    totals[SHARED_SYMBOLS : SHARED_SYMBOLS + len(own)] = own["count"]
    totals[shared["symbol"]] = shared["tokens"]
    spread[shared["symbol"]] = np.log10(shared["tokens"] + shared["types"] + 1)
    return Vocabulary(int(totals.sum()), len(own) + int(shared["types"].sum()), symbols, totals, spread)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, the lowest byte of all numbers first, which compresses well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def encode(texts: Iterable[bytes], symbols: dict[bytes, int]) -> tuple[list[np.ndarray], list[bytes]]:
    """The tokens of each text as numbers, and the distinct rarer words of all texts.

    Rarer words are numbered in order, from the number of symbols on.
    """
    size, rare, codes = SHARED_SYMBOLS + len(symbols), {}, []
    for text in texts:
        words = text.lower().split()
        words.append(END)
        found = np.fromiter(map(symbols.get, words, repeat(-1)), np.int32, len(words))
        places = np.flatnonzero(found < 0)
        found[places] = [rare.setdefault(words[at], size + len(rare)) for at in places.tolist()]
        codes.append(found)
    return codes, list(rare)


BLOCK = "held_out boolean, ids binary, named binary, lengths binary, codes binary, rare binary, kinds binary"


def encoded_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Blocks of texts as ``encode`` gives them, stored for all later steps.

    A block has about ``BLOCK_BYTES`` of text, or one longer text, and is either held out or not.
    ``kinds`` has the symbol that each of its rarer words shares.
    """
    symbols = Shared(docs.sparkSession, vocabulary.symbols)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            for held_out, part in batch.groupby("held_out"):
                codes, rare = encode(part["text"], symbols.value)
                yield pd.DataFrame({
                    "held_out": [held_out],
                    "ids": [packed(part["id"].to_numpy(np.int64))],
                    "named": [packed(part["named"].to_numpy(np.int8))],
                    "lengths": [packed(np.fromiter(map(len, codes), np.int32))],
                    "codes": [packed(np.concatenate(codes))],
                    "rare": [b" ".join(rare)],
                    "kinds": [packed(np.fromiter(map(shared_symbol, rare), np.int32, len(rare)))],
                })

    # Numbers with NULLs among them would lose digits in pandas.
    ids = F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("id"), F.col("doc_id").isNotNull().alias("named")
    rows = docs.select(*ids, "held_out", "text").mapInPandas(blocks, BLOCK)
    return stored(rows.withColumn("block", F.monotonically_increasing_id()), "text-symbols")


def texts_of(codes: np.ndarray, lengths: bytes) -> list[np.ndarray]:
    """The tokens of each text of a block."""
    return np.split(codes, unpacked(lengths).cumsum()[:-1])


def first_model(vocabulary: Vocabulary, states: int = STATES, seed: int = 11) -> Model:
    """States that tend to last and prefer random symbols, for training to start from."""
    random = np.random.default_rng(seed)
    emit = (vocabulary.counts[:, None] + 1) * random.lognormal(0, 1, (len(vocabulary.counts), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _symbol_counts(encoded: DataFrame, model: Model) -> np.ndarray:
    """Expected counts of one Baum-Welch step over all texts.

    Rows: one for each symbol, then the moves from each state, then the first states.
    """
    size, states = model.emit.shape
    shared, columns = Shared(encoded.sparkSession, model), [f"state_{k}" for k in range(states)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((size + states + 1, states))
        for batch in batches:
            for codes, lengths, kinds in batch.itertuples(index=False):
                symbols = np.concatenate([np.arange(size, dtype=np.int32), unpacked(kinds)])[unpacked(codes)]
                before, moves, emissions, _ = expected_counts(cut(texts_of(symbols, lengths), size), shared.value)
                sums += np.vstack([emissions, moves, before])
        filled = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame(sums[filled], columns=columns).assign(place=filled)

    rows = encoded.select("codes", "lengths", "kinds").mapInPandas(count, ", ".join(f"{c} double" for c in columns) + ", place long")
    found = rows.groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    shared.unpersist()
    sums = np.zeros((size + states + 1, states))
    sums[found["place"]] = found[columns]
    return sums


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, steps: int = TRAINING_STEPS) -> Model:
    """Fit the states to all rows of ``encoded`` by ``steps`` Baum-Welch steps."""
    size = len(vocabulary.counts)
    average = (vocabulary.counts + 1) / (vocabulary.counts + 1).sum()
    model = first_model(vocabulary, states)
    for _ in range(steps):
        sums = _symbol_counts(encoded, model)
        emit, move, before = sums[:size] + PRIOR * average[:, None], sums[size:-1] + 1, sums[-1] + 1
        model = Model(before / before.sum(), move / move.sum(axis=1)[:, None], emit / emit.sum(axis=0))
    return model


def with_words(model: Model, kinds: np.ndarray, factors: np.ndarray | float = 1.0) -> Model:
    """Give the rarer words of a block symbols of their own, after those of the model.

    ``factors`` tells by what each state's emission of a word differs from that of its symbol.
    """
    return model._replace(emit=np.vstack([model.emit, model.emit[kinds] * factors]))


def word_factors(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """How much more or less each state emits every rarer word than its symbol's average word.

    One more pass over the training texts sums the expected count of every word in every state.
    Within a symbol, a state's share of a word follows from that count, mixed with the word's
    count in all states.  The shares of all known words and one unknown one add up to one.
    """
    states = model.emit.shape[1]
    shared, columns = Shared(encoded.sparkSession, model), [f"state_{k}" for k in range(states)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for codes, lengths, rare, kinds in batch.itertuples(index=False):
                own = with_words(shared.value, unpacked(kinds))
                emissions = expected_counts(cut(texts_of(unpacked(codes), lengths), len(own.emit)), own)[2][len(shared.value.emit) :]
                yield pd.DataFrame(emissions.astype(np.float32), columns=columns).assign(word=rare.split())

    found = encoded.select("codes", "lengths", "rare", "kinds").mapInPandas(count, ", ".join(f"{c} float" for c in columns) + ", word binary")
    sums = found.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns])

    @F.pandas_udf("int")
    def symbol(words: pd.Series) -> pd.Series:
        return words.map(shared_symbol).astype("int32")

    words = stored(sums.join(counts, "word").withColumn("symbol", symbol("word")), "rare-words")
    totals = words.groupBy("symbol").agg(F.sum("count").alias("_all"), *[F.sum(c).alias(f"_{c}") for c in columns])
    by_state = [F.col(c) * F.col("_all") / F.greatest(f"_{c}", F.lit(1e-9)) for c in columns]
    mixed = [1 + OWN_SHARE * (part - F.col("count")) / (F.col("count") + 1) for part in by_state]
    # A symbol that a state never emits tells nothing about its words there.
    kept = [F.when(F.col(f"_{c}") > 1e-6, factor).otherwise(1.0).cast("float").alias(c) for c, factor in zip(columns, mixed)]
    return words.join(F.broadcast(totals), "symbol").select("word", "count", *kept)  # at most SHARED_SYMBOLS rows


def factors_by_block(encoded: DataFrame, words: DataFrame) -> DataFrame:
    """Count and factors of the rarer words of every block, in several rows for each block.

    Blocks and ``words`` meet in buckets of words.  The number of buckets follows the number of words
    that blocks ask for, and each word is asked for once by a block, so buckets stay small.
    """
    asked_words = encoded.agg(F.sum(F.length("kinds") / 4)).first()[0] or 0
    buckets, columns = 1 + int(asked_words) // BUCKET_WORDS, [c for c in words.columns if c.startswith("state_")]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rare in batch.itertuples(index=False):
                listed = np.array(rare.split(), object)
                bucket = np.fromiter(map(crc32, listed), np.int64, len(listed)) % buckets
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                places = np.split(order.astype(np.int32), starts[1:])
                yield pd.DataFrame({"bucket": found, "block": block, "places": map(packed, places), "words": [b" ".join(listed[at]) for at in places]})

    def answer(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        lists = [words.split() for words in asked["words"]]
        at = pd.Index(known["word"], dtype=object).get_indexer(list(chain.from_iterable(lists)))
        # Words that no training text has stand last.
        counts = np.append(known["count"].to_numpy(np.int64), 0)[at]
        factors = np.vstack([known[columns].to_numpy(np.float32), np.ones(len(columns), np.float32)])[at]
        ends = np.cumsum(list(map(len, lists)))[:-1]
        return pd.DataFrame({
            "block": asked["block"],
            "places": asked["places"],
            "counts": list(map(packed, np.split(counts, ends))),
            "factors": [packed(part.ravel()) for part in np.split(factors, ends)],
        })

    asked = encoded.filter(F.length("rare") > 0).select("block", "rare").mapInPandas(ask, "bucket long, block long, places binary, words binary")
    known = words.withColumn("bucket", F.crc32("word") % buckets)
    pairs = asked.groupBy("bucket").cogroup(known.groupBy("bucket"))
    return pairs.applyInPandas(answer, "block long, places binary, counts binary, factors binary")


SCORED = "id long, named boolean, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_texts(encoded: DataFrame, words: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Scores of all encoded texts; ``words`` has the count and factors of every rarer word."""
    total = np.log10(vocabulary.tokens + vocabulary.types + 1)
    shared = Shared(encoded.sparkSession, (vocabulary, model))

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        vocabulary, model = shared.value
        block = blocks.iloc[0]
        kinds, codes, lengths = unpacked(block["kinds"]), unpacked(block["codes"]), unpacked(block["lengths"])
        counts, factors = np.zeros(len(kinds)), np.ones((len(kinds), model.emit.shape[1]))
        for _, places, count, factor in answers.itertuples(index=False):
            places = unpacked(places)
            counts[places] = unpacked(count, np.int64)
            factors[places] = unpacked(factor, np.float32).reshape(len(places), -1)
        known = np.concatenate([vocabulary.counts, counts])
        # A rarer word has its part of what its symbol emits.
        part = np.concatenate([np.zeros(len(vocabulary.counts)), np.log10(counts + 1) - vocabulary.spread[kinds]])
        own = with_words(model, kinds, factors)
        likelihood = forward(cut(texts_of(codes, block["lengths"]), len(own.emit)), own)[0] / np.log(10)
        by_text = [np.add.reduceat(values[codes], lengths.cumsum() - lengths) for values in ((known > 0).astype(np.int64), np.log10(known + 1), part)]
        return pd.DataFrame({
            "id": unpacked(block["ids"], np.int64),
            "named": unpacked(block["named"], np.int8).astype(bool),
            "held_out": block["held_out"],
            "n_tokens": lengths,
            "n_known": by_text[0],
            "base_score": by_text[1] - lengths * total,
            "score": likelihood + by_text[2],
        })

    scored = encoded.groupBy("block").cogroup(factors_by_block(encoded, words).groupBy("block")).applyInPandas(score, SCORED)
    tokens = F.lit(vocabulary.tokens).cast("long").alias("train_tokens")
    doc_id = F.when(F.col("named"), F.col("id")).alias("doc_id")
    return scored.select(doc_id, "held_out", "n_tokens", "n_known", tokens, "base_score", "score")


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on six of seven documents and score all of them.

    A hash of ``doc_id`` chooses the documents held out.  NULL and empty texts consist of
    their end only.  Repeated rows are texts of their own.  Scores are log10 probabilities.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    texts = docs.select("doc_id", held_out.alias("held_out"), utf8("text").alias("text"))
    training = texts.filter(~held_out)
    counts = stored(word_counts(training), "word-counts")
    vocabulary = build_vocabulary(counts)
    encoded = encoded_texts(texts, vocabulary)
    seen = encoded.filter(~F.col("held_out"))
    model = train(seen, vocabulary)
    return score_texts(encoded, word_factors(seen, counts, vocabulary, model), vocabulary, model)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(read_table(spark, folder, "documents"))
