"""Benchmark decontamination: find documents that contain test items.

The test items form a BM25 inverted index.  Every document is cut into overlapping passages,
long enough that any item lies whole in one of them, and every passage is a query.  A term's
score is divided by the score its item reaches against itself, so 1 means that the passage
holds all terms of the item, and one threshold suits items of any length.

The items are indexed in blocks of similar length.  Each block knows the highest score every
term can add for any of its items.  A text skips a block if those maxima cannot reach the threshold
in any passage.  Otherwise the postings tell what each item can reach in every passage, and only
passages where one can reach the threshold are scored exactly.  Items above the
threshold count as found only if the passage repeats their question and their answer.

Case and punctuation do not count: an item is the same in capitals, in quotation marks or at
the end of a sentence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Shared, read_table, stored, utf8

MIN_SCORE = 0.6
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 64
#: Bounds the memory that a long text takes.
STRETCHES_AT_ONCE = 1_000
#: Items held in one index, a few dozen MB; more items are searched index by index.
ITEMS_PER_INDEX = 5_000

LEAKS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def comparable(text: str | Column) -> Column:
    """The text in lower case, with spaces for punctuation and symbols, as UTF-8 bytes.

    Capitals come first, as some letters have none of their own: ß becomes ss.
    """
    capitals = F.upper(F.col(text) if isinstance(text, str) else text)
    return utf8(F.lower(F.regexp_replace(capitals, r"[\p{P}\p{S}\p{Z}&&[^ ]]+", " ")))


def shingles(words: list[bytes]) -> set[bytes]:
    """Runs of ``SHINGLE_WORDS`` words; all words if there are fewer."""
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    return {b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(last)} if words else set()


@dataclass
class Block:
    """Some items of similar length."""

    longest: int  # words of the longest item
    items: np.ndarray
    highest: np.ndarray  # highest score of each term of the index; the last entry is for other words
    rows: np.ndarray  # row of each term in ``scores``
    scores: np.ndarray  # terms of the block x items; row 0 is for other words


@dataclass
class ItemIndex:
    terms: dict[bytes, int]
    blocks: list[Block]
    parts: list[tuple[set[bytes], set[bytes]]]  # question and answer of each item
    ids: list[int]


@dataclass
class ItemStatistics:
    """What a term's score depends on besides its item."""

    items: int
    mean_length: float
    frequency: dict[bytes, int]  # items that hold each term


def build_index(items: pd.DataFrame, statistics: ItemStatistics) -> ItemIndex:
    """Index ``items`` (item_id, question, answer as ``comparable``) that have at least one word each.

    ``statistics`` cover all items, so an item's scores do not depend on the index that holds it.
    """
    parts = [(q.split(), a.split()) for q, a in zip(items["question"], items["answer"])]
    texts = [question + answer for question, answer in parts]
    terms = {word: n for n, word in enumerate(sorted(set().union(*texts)))}
    codes = [np.unique([terms[word] for word in words], return_counts=True) for words in texts]
    frequency = np.array([statistics.frequency[word] for word in terms])
    idf = np.log1p((statistics.items - frequency + 0.5) / (frequency + 0.5))
    lengths = np.array([len(words) for words in texts])
    blocks = []
    by_length = np.argsort(lengths, kind="stable")
    for start in range(0, len(texts), ITEMS_PER_BLOCK):
        chosen = by_length[start : start + ITEMS_PER_BLOCK]
        own = np.unique(np.concatenate([codes[item][0] for item in chosen]))
        rows = np.zeros(len(terms) + 1, np.int64)
        rows[own] = np.arange(1, len(own) + 1)
        scores = np.zeros((len(own) + 1, len(chosen)))
        for column, item in enumerate(chosen):
            found, counts = codes[item]
            damping = K1 * (1 - B + B * lengths[item] / statistics.mean_length)
            weights = idf[found] * counts * (K1 + 1) / (counts + damping)
            scores[rows[found], column] = weights / weights.sum()
        blocks.append(Block(int(lengths[chosen].max()), chosen, scores.max(axis=1)[rows], rows, scores))
    # Two parts of a few words each say little, so short items must occur in one piece.
    pieces = [(q, a) if len(q) + len(a) >= SHINGLE_WORDS else (q + a, []) for q, a in parts]
    return ItemIndex(terms, blocks, [(shingles(q), shingles(a)) for q, a in pieces], items["item_id"].tolist())


def overlap(part: set[bytes], words: list[bytes]) -> float:
    """Share of the item part's shingles that the passage has; 1 for an empty part."""
    if not part:
        return 1.0
    if len(part) == 1:  # may be shorter than a shingle
        (piece,) = part
        return float(b" %b " % piece in b" %b " % b" ".join(words))
    return len(part & shingles(words)) / len(part)


def search(text: bytes, index: ItemIndex) -> list[tuple[int, float, float, float]]:
    """Items found in one ``comparable`` text, each with its best passage's score and overlaps."""
    words = text.split()
    if not words:
        return []
    other = len(index.terms)
    codes = np.fromiter(map(index.terms.get, words, repeat(other)), np.int64, len(words))
    places = np.flatnonzero(codes != other)
    found: dict[int, tuple] = {}
    for block in index.blocks:
        # Passages are twice as long as the longest item and start at every such length.
        step = block.longest
        reach = np.add.reduceat(block.highest[codes], np.arange(0, len(words), step))
        reach[:-1] += reach[1:]
        if reach.max() < MIN_SCORE:
            continue
        # What each item can reach: a term counts once in a stretch, however often it is repeated.
        stretch, term = np.divmod(np.unique(places // step * other + codes[places]), other)
        first, possible = np.flatnonzero(np.diff(stretch, prepend=-1)), np.zeros((len(reach), len(block.items)))
        for part in np.split(first, range(STRETCHES_AT_ONCE, len(first), STRETCHES_AT_ONCE)):
            last = np.searchsorted(stretch, stretch[part[-1]], "right")
            possible[stretch[part]] = np.add.reduceat(block.scores[block.rows[term[part[0] : last]]], part - part[0], axis=0)
        possible[:-1] += possible[1:]
        for start in (np.flatnonzero(possible.max(axis=1) >= MIN_SCORE - 1e-9) * step).tolist():
            present = np.unique(codes[start : start + 2 * step])
            if block.highest[present].sum() < MIN_SCORE:
                continue
            scores = block.scores[block.rows[present]].sum(axis=0)
            for column in np.flatnonzero(scores >= MIN_SCORE).tolist():
                item, passage = int(block.items[column]), words[start : start + 2 * step]
                question, answer = (overlap(part, passage) for part in index.parts[item])
                if min(question, answer) >= MIN_OVERLAP:
                    leak = (index.ids[item], float(scores[column]), question, answer)
                    found[item] = max(found.get(item, leak), leak)
    return [found[item] for item in sorted(found)]


def leaks_in(text: str | Column, items: DataFrame) -> Column:
    """The test items found in each text, as an array of the structs of ``LEAKS``.

    ``items`` has ``item_id``, ``question`` and ``answer``.  Items with fewer than
    ``SHINGLE_WORDS`` words are found where all their words stand in a row; items without words
    are never found.  NULL and empty texts have no leaks.  An item listed twice is reported twice.
    """
    parts = items.select(F.col("item_id").cast("long"), comparable("question").alias("question"), comparable("answer").alias("answer"))
    words = F.filter(F.split(F.concat_ws(" ", F.col("question").cast("string"), F.col("answer").cast("string")), r"[ \t-\r]+"), lambda w: w != "")
    parts = stored(parts.withColumn("words", words).filter(F.size("words") > 0).withColumn("part", F.xxhash64("item_id", "question", "answer")), "test-items")
    count, mean_length = parts.agg(F.count("*"), F.avg(F.size("words"))).first()
    number = -(-count // ITEMS_PER_INDEX)
    listed = parts.select((F.pmod("part", F.lit(number)) if number else F.lit(0)).alias("part"), F.explode(F.array_distinct("words")).alias("word"))
    frequency = listed.groupBy("word").agg(F.count("*").alias("items"))
    leaks = []
    for part in range(number):
        held = parts.filter(F.pmod("part", F.lit(number)) == part).select("item_id", "question", "answer").toPandas()
        terms = frequency.join(listed.filter(F.col("part") == part).select("word").distinct(), "word").toPandas()
        if len(held):
            statistics = ItemStatistics(count, mean_length, dict(zip(terms["word"].str.encode("utf-8"), terms["items"])))
            leaks.append(_search_with(Shared(items.sparkSession, build_index(held, statistics)))(comparable(text)))
    return (F.concat(*leaks) if leaks else F.array()).cast(LEAKS)


def _search_with(shared: Shared):
    @F.pandas_udf(LEAKS)
    def search_part(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, leak)) for leak in search(text, shared.value)] for text in texts])

    # Otherwise Spark searches every text once more, to leave out texts without leaks early.
    return search_part.asNondeterministic()


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Split test items that are one text: the last third of the words is the answer.

    The last sentence would be a poor choice, as it is often a single word.
    """
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), "")
    length = F.ceil(F.size("words") * 2 / 3).cast("int")
    parts = benchmark.select("item_id", words.alias("words")).withColumn("length", length)
    question = F.array_join(F.slice("words", 1, "length"), " ")
    answer = F.array_join(F.slice("words", F.col("length") + 1, F.size("words")), " ")
    return parts.select("item_id", question.alias("question"), answer.alias("answer"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items found in documents, one row for each document and item."""
    items = question_and_answer(read_table(spark, folder, "benchmark"))
    found = read_table(spark, folder, "documents").select("doc_id", leaks_in("text", items).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))
