"""Line deduplication over overlapping windows of three lines.

Every three consecutive lines of a text form a window, blank lines aside.  A window that
occurs more than once in the corpus stays at its first place, in order of document id and
line.  At every later place its lines are removed; overlapping windows remove their lines
together.  A text with fewer lines is one window.

The first place of any line's content is never part of a later window, so no line disappears
from the corpus altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from strata.llm.common import read_table, stored, utf8

WINDOW_LINES = 3


def text_windows(text: bytes, size: int = WINDOW_LINES) -> list[tuple[int, bytes]]:
    """First line number and hash of each window of a text.

    Lines are compared without surrounding white space.
    """
    lines = [(n, line.strip()) for n, line in enumerate(text.split(b"\n"))]
    lines = [(n, line) for n, line in lines if line]
    last = max(1, len(lines) - size + 1) if lines else 0
    return [(lines[i][0], xxh3_128_digest(b"\n".join(line for _, line in lines[i : i + size]))) for i in range(last)]


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, h, *window) for i, h, text in batch.itertuples(index=False) for window in text_windows(text)]
        found = pd.DataFrame(rows, columns=["doc_id", "text_hash", "line", "window"])
        yield found.astype({"doc_id": "Int64"})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the first ``lines`` of all windows found earlier elsewhere."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), utf8("text").alias("text"))
    windows = stored(texts.mapInPandas(_windows, "doc_id long, text_hash long, line int, window binary"), "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = first.filter("first < last").select("window", "first")
    later = windows.join(repeated, "window").filter(place > F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def without_windows(text: bytes, starts: list[int], size: int = WINDOW_LINES) -> tuple[str, list[int]]:
    """The text without the windows that start at these lines, and the numbers of its lost lines."""
    lines = text.split(b"\n")
    filled = [n for n, line in enumerate(lines) if line.strip()]
    covered = {n for at, line in enumerate(filled) if line in starts for n in filled[at : at + size]}
    kept = b"\n".join(line for n, line in enumerate(lines) if n not in covered)
    return kept.decode("utf-8", "replace"), sorted(covered)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, and ``removed_lines`` of every document.

    Lines are numbered from 0.  Blank lines stay.  NULL and empty texts are returned as they
    are.  Rows that repeat both id and text count as one document and keep the same lines.
    Documents without an id come last in the order.
    """

    @F.pandas_udf("struct<text:string,lines:array<int>>")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        found = [(None, None) if s is None else without_windows(t, set(s)) for t, s in zip(texts, starts)]
        return pd.DataFrame(found, columns=["text", "lines"], dtype=object)

    later = stored(repeated_windows(docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}), "later-windows")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    # The table of later windows grows with the corpus, so it is never broadcast.
    joined = texts.join(later.hint("merge"), texts["doc_id"].eqNullSafe(later["_id"]) & (texts["hash"] == later["_hash"]), "left")
    repeats = F.col("lines").isNotNull()
    changed = cleaned(F.when(repeats, F.col("text")).cast("binary"), "lines")
    found = joined.select("doc_id", "text", repeats.alias("repeats"), changed.alias("found"))
    text = F.when(F.col("repeats"), F.col("found.text")).otherwise(F.col("text"))
    return found.select("doc_id", text.alias("text"), F.coalesce("found.lines", F.array().cast("array<int>")).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line windows that stand earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
