"""Helpers shared by the text operators.

Words are runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return.  Those are exactly the bytes at which ``bytes.split()`` splits, and
``bytes.lower()`` lower-cases exactly A to Z, so the operators pass texts to Python tasks as
UTF-8 bytes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stored

__all__ = ["Shared", "read_table", "small_batches", "stored", "text_bytes", "utf8"]


class Shared:
    """A value that is sent to every executor once and unpacked once in each task.

    Spark sends objects of this package by name.  Here they carry their code with them, as the
    executors may not have the package.
    """

    def __init__(self, spark: SparkSession, value: object) -> None:
        self.sent, self.held = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    @property
    def value(self) -> object:
        if self.held is None:
            self.held = pickle.loads(self.sent.value)
        return self.held

    def unpersist(self) -> None:
        self.sent.unpersist()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(batches: Iterator[pd.DataFrame], column: str, size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Split batches so that each holds about ``size`` bytes of ``column``, or one longer value."""
    for batch in batches:
        ends = np.fromiter(map(len, batch[column]), np.int64, len(batch)).cumsum()
        for _, part in batch.groupby(ends // size):
            yield part


def utf8(text: str | Column) -> Column:
    """The text as UTF-8 bytes; NULL is an empty text."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def text_bytes(text: str | Column) -> Column:
    """Size of the text in UTF-8 bytes; 0 for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
