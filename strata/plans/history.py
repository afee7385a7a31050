"""Type 2 histories kept as tables and maintained from batches of changes.

Beside each history lies its log: the one change that counts for every key and time.  Both are
stored in the same buckets of keys.  A batch reads and rewrites only the buckets that hold one of
its keys.  Their histories are computed from the log, so late changes split the version they fall
into and replays change nothing.

The number of buckets follows the size of the log.  Each number has a folder of its own, which
appears only when it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.scd import scd2_changes, scd2_history
from strata.session import stored
from strata.sources.partitions import attach_partitions, create_partitions, partitioned_table, replace_partitions, snapshot
from strata.sources.tables import Warehouse, list_subdirs

BUCKET = "key_bucket"
#: Changes in a bucket on average.  A log that outgrows four times as many gets more buckets.
BUCKET_ROWS = 1_000_000


@dataclass(frozen=True)
class History:
    """A type 2 history: its table, and how it follows from changes (see ``scd2_history``)."""

    table: str
    key: str
    sequence: str
    tracked: Sequence[str]
    tiebreak: Sequence[str]

    @property
    def log(self) -> str:
        return f"changes.{self.table.split('.')[1]}"

    def changes(self, rows: DataFrame) -> DataFrame:
        return scd2_changes(rows, [self.key], self.sequence, self.tracked, self.tiebreak)

    def versions(self, rows: DataFrame) -> DataFrame:
        return scd2_history(rows, [self.key], self.sequence, self.tracked, self.tiebreak)


def _folder(wh: Warehouse, table: str, buckets: int) -> str:
    return f"{wh.table_dir(*table.split('.'))}/buckets-{buckets:07d}"


def bucket_count(spark: SparkSession, wh: Warehouse, table: str) -> int:
    """Number of buckets in which a history or log is stored; 0 before its first change."""
    names = list_subdirs(spark, wh.table_dir(*table.split(".")))
    return max((int(name.removeprefix("buckets-")) for name in names if name.startswith("buckets-")), default=0)


def _bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.crc32(key), F.lit(buckets)).cast("string"))


def history_table(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The stored history, without its bucket column."""
    return snapshot(spark, name, _folder(wh, name, bucket_count(spark, wh, name)), BUCKET)


def declare_history(spark: SparkSession, wh: Warehouse, name: str, schema: StructType) -> None:
    """Name an empty history table in the catalog if there is none."""
    folder = _folder(wh, name, bucket_count(spark, wh, name))
    if partitioned_table(spark, name, folder, BUCKET) is None:
        attach_partitions(spark, name, folder, BUCKET, StructType([*schema.fields]).add(BUCKET, "string"))


def _store_whole(spark: SparkSession, wh: Warehouse, table: str, rows: DataFrame, key: str, buckets: int) -> None:
    create_partitions(spark, _bucketed(rows, key, buckets), table, _folder(wh, table, buckets), BUCKET)


def apply_changes(spark: SparkSession, wh: Warehouse, history: History, batch: DataFrame) -> None:
    """Add the changes in ``batch`` to the log and bring the history up to date.

    If a run stops half-way, applying the same batch again completes it.
    """
    key, buckets = history.key, bucket_count(spark, wh, history.log)
    changes, touched = stored(history.changes(batch), "changes"), []
    if not buckets:
        rows = changes.count()
        if not rows:
            return
        buckets = 1 + rows // BUCKET_ROWS
        _store_whole(spark, wh, history.log, changes, key, buckets)
    else:
        changes = _bucketed(changes, key, buckets)
        touched = sorted(row[0] for row in changes.select(BUCKET).distinct().collect())
        if not touched:
            return
        folder = _folder(wh, history.log, buckets)
        log = partitioned_table(spark, history.log, folder, BUCKET)
        known = log.filter(F.col(BUCKET).isin(touched))
        merged = history.changes(known.unionByName(changes, allowMissingColumns=True))
        replace_partitions(spark, _bucketed(merged, key, buckets), touched, history.log, folder, BUCKET)
        rows = snapshot(spark, history.log, folder, BUCKET).count()
        if rows > 4 * BUCKET_ROWS * buckets:
            log, buckets = snapshot(spark, history.log, folder, BUCKET), 1 + rows // BUCKET_ROWS
            _store_whole(spark, wh, history.log, log, key, buckets)
    folder = _folder(wh, history.log, buckets)
    if bucket_count(spark, wh, history.table) != buckets:  # new, or the log has got more buckets
        _store_whole(spark, wh, history.table, history.versions(snapshot(spark, history.log, folder, BUCKET)), key, buckets)
        return
    log = partitioned_table(spark, history.log, folder, BUCKET).filter(F.col(BUCKET).isin(touched))
    versions = _bucketed(history.versions(log), key, buckets)
    replace_partitions(spark, versions, touched, history.table, _folder(wh, history.table, buckets), BUCKET)
