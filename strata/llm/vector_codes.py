"""Compress vectors to four bytes by product quantization, with exact searches through pivots.

Vectors become whole numbers and are cut into four parts.  Each part position has a codebook of
at most 256 entries, learned in rounds: every part is assigned to its nearest entry, then every
entry moves to the mean of its parts.

The nearest entry is found as in LAESA.  The distances from each part to a few fixed pivots are
computed once and stored.  Each round needs only the distances from the pivots to the entries.  The
difference of the two is a lower bound of the distance from part to entry.  Entries with the lowest
bounds are tried first, and those whose bound exceeds the best distance are never evaluated.
Distances that decide are exact integers, so results do not depend on rounding.

- Vectors that are NULL or hold NULL, infinite or not-a-number components are left out.
- Shorter vectors are filled up with zeros, so that all have the same length.
- Components beyond 16,384 count as that, which keeps sums of squares within 64 bits.
- Rows with a repeated or missing id are vectors of their own; missing ids sort last.
- With fewer than 256 vectors, codebooks have fewer entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 16_384 * SCALE
#: Distances to so many pivots are kept for each part.
PIVOTS = 8
#: Entries with the lowest bounds, which are tried before the rest.
TRIED_FIRST = 3

CODED = "id string, label string, code string, error long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and the whole-number components ``x`` of every usable vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Ids and labels become text.
    """

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    kept = vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", usable))
    return kept.select("vec_id", F.col("label").cast("string"), F.transform("embedding", whole).alias("x"))


def as_parts(rows: pd.Series, width: int) -> np.ndarray:
    """Components as an array (vector, part, place), filled up with zeros."""
    out = np.zeros((len(rows), PARTS * width), np.int64)
    for n, x in enumerate(rows):
        out[n, : len(x)] = x
    return out.reshape(len(rows), PARTS, width)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each as far as possible from those before it."""
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < count:
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        if not nearest.max():
            break
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to each of the others, rounded to 32 bits."""
    return np.stack([np.sqrt(((points - other) ** 2).sum(axis=1)) for other in others], axis=1).astype(np.float32)


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, the first of equally near ones, and its squared distance.

    ``to_pivots`` holds the distances from the points to the ``pivots``.
    """
    from_entries = distances(entries, pivots)
    bounds = np.zeros((len(entries), len(points)), np.float32)
    for n in range(len(pivots)):
        np.maximum(bounds, np.abs(from_entries[:, n, None] - to_pivots[None, :, n]), out=bounds)
    # Rounding must not make a bound larger than the distance.
    bounds -= np.float32(1e-6) * (to_pivots.max(initial=0) + from_entries.max(initial=0))

    best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    reach = np.full(len(points), np.inf, np.float32)

    def evaluate(point: np.ndarray, entry: np.ndarray | int) -> None:
        apart = points[point] - entries[entry]
        error = np.einsum("ij,ij->i", apart, apart)
        better = (error < least[point]) | ((error == least[point]) & (entry < best[point]))
        point = point[better]
        best[point], least[point] = entry if np.isscalar(entry) else entry[better], error[better]
        reach[point] = np.sqrt(least[point]) * (1 + 1e-6)

    every = np.arange(len(points))
    for _ in range(min(TRIED_FIRST, len(entries))):
        lowest = bounds.argmin(axis=0)
        evaluate(every, lowest)
        bounds[lowest, every] = np.inf
    for entry in range(len(entries)):
        evaluate(np.flatnonzero(bounds[entry] <= reach), entry)
    return best, least


def codebook_digest(codebooks: np.ndarray) -> str:
    """Hash of all components, by part, entry and place, written as decimal numbers."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def quantize(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Code and squared error of every vector, and the codebooks (part, entry, place).

    ``vectors`` is as for ``whole_vectors``.  The result has the columns of ``CODED``.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors), "whole-vectors")
    width = -(-(whole.agg(F.max(F.size("x"))).first()[0] or 0) // PARTS)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(ENTRIES).select("x").toPandas()
    codebooks = as_parts(first["x"], width).transpose(1, 0, 2)
    if not codebooks.size:
        empty = whole.select(F.col("vec_id").cast("string").alias("id"), "label", F.lit("00" * PARTS).alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, codebooks
    pivots = [far_apart(book, PIVOTS) for book in codebooks]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = as_parts(rows["x"], width)
            far = np.concatenate([distances(parts[:, n], pivots[n]) for n in range(PARTS)], axis=1)
            parts = parts.astype(np.int32)
            yield rows[["id", "label"]].assign(parts=[x.tobytes() for x in parts], far=[x.tobytes() for x in far])

    ids = whole.select(F.col("vec_id").cast("string").alias("id"), "label", "x")
    measured = stored(ids.mapInPandas(measure, "id string, label string, parts binary, far binary"), "pivot-distances")
    ends = np.cumsum([len(p) for p in pivots])

    def assigned(rows: pd.DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        parts = np.frombuffer(b"".join(rows["parts"]), np.int32).reshape(len(rows), PARTS, width).astype(np.int64)
        far = np.split(np.frombuffer(b"".join(rows["far"]), np.float32).reshape(len(rows), -1), ends[:-1], axis=1)
        return parts, [nearest_entries(parts[:, n], far[n], codebooks[n], pivots[n]) for n in range(PARTS)]

    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(codebooks)

        def add_up(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            sums = np.zeros((*shared.value.shape[:2], width + 1), np.int64)  # the last place counts parts
            for rows in batches:
                parts, found = assigned(rows, shared.value)
                for n, (entry, _) in enumerate(found):
                    np.add.at(sums[n], entry, np.pad(parts[:, n], ((0, 0), (0, 1)), constant_values=1))
            filled = np.flatnonzero(sums)
            yield pd.DataFrame({"place": filled, "total": sums.ravel()[filled]})

        # One row for each component of the codebooks, whatever the number of vectors.
        totals = measured.select("parts", "far").mapInPandas(add_up, "place long, total long")
        totals = totals.groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        sums.ravel()[totals["place"]] = totals["total"]
        count = sums[:, :, -1:]
        codebooks = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)

    final = spark.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            _, found = assigned(rows, final.value)
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield rows[["id", "label"]].assign(code=[x.tobytes().hex() for x in codes], error=sum(error for _, error in found))

    return measured.mapInPandas(encode, CODED), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector, its error, and the total error of all vectors with its label."""
    vectors = read_table(spark, folder, "embeddings")
    codes, codebooks = quantize(vectors)
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").cast(vectors.schema["vec_id"].dataType).alias("vec_id"),
        "code",
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
