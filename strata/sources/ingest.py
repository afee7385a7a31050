"""Incremental ingestion of landed files into append-only bronze folders.

A stream lists the files that no earlier run landed; it reads their paths, not their
contents.  Each micro-batch reads its files and writes them to bronze with the tracked schema:

- Files that agree on their types are read together.  A column that some of them lack reads
  NULL for their rows.
- A column that some files send with another type is cast to the tracked one.  Values that do
  not fit, or would change, become NULL and are kept, as text, in the JSON column
  ``_rescued_data``.
- Column names match regardless of case, and keep the spelling of the tracked schema.
- Columns seen for the first time extend the tracked schema.

A micro-batch is written to a hidden folder and then renamed to ``b<batch id>``.  If that folder
exists when the batch is replayed, the batch is complete and is not written again, so every file
lands exactly once and readers never see half a batch.  This needs a file system with atomic
renames.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from strata.sources.schema_tracking import RESCUE_COLUMN, extend_schema, load_schema, source_order, track_schema
from strata.sources.tables import Warehouse, append_batch, path_exists, register_stream_table
from strata.streaming.runner import start_available

#: The paths of one micro-batch pass through the driver, so their number is bounded.
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Dataset:
    """A landed dataset: its name and the folder or glob its files land in."""

    name: str
    source: str
    fmt: str = "parquet"
    max_files_per_trigger: int = MAX_FILES_PER_BATCH


def conform(df: DataFrame, tracked: StructType) -> DataFrame:
    """Cast ``df`` to the tracked schema; values that the cast can't keep go to ``_rescued_data``.

    Text may be written in several ways, such as 7.0 and 7.00, so it only has to be readable.
    Other values must be the same after casting them back.
    """
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    cols, failed = [], []
    for f in tracked.fields:
        sent = have.get(f.name.lower())
        if sent is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif sent == f.dataType:
            cols.append(F.col(f.name).alias(f.name))
        else:
            cast = F.col(f.name).try_cast(f.dataType)
            if not isinstance(sent, StringType):
                cast = F.when(cast.try_cast(sent).eqNullSafe(F.col(f.name)), cast)
            cols.append(cast.alias(f.name))
            failed.append(F.when(F.col(f.name).isNotNull() & cast.isNull(), F.col(f.name).cast("string")).alias(f.name))
    rescued = F.to_json(F.struct(*failed)) if failed else F.lit("{}")
    return df.select(*cols, F.when(rescued != "{}", rescued).alias(RESCUE_COLUMN))


def _agree(a: StructType, b: StructType) -> bool:
    types = {f.name.lower(): f.dataType for f in a.fields}
    return all(types.get(f.name.lower(), f.dataType) == f.dataType for f in b.fields)


def agreeing_files(spark: SparkSession, paths: list[str], fmt: str) -> list[tuple[StructType, list[str]]]:
    """The files in groups that agree on the types of their columns, with all their columns.

    Spark compares the files' footers in parallel tasks.  If they disagree, each half is tried
    on its own, and the groups of both halves that agree are joined again.
    """
    try:
        return [(spark.read.format(fmt).option("mergeSchema", "true").load(paths).schema, paths)]
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    half = len(paths) // 2
    groups = agreeing_files(spark, paths[:half], fmt)
    for schema, files in agreeing_files(spark, paths[half:], fmt):
        at = next((n for n, (other, _) in enumerate(groups) if _agree(other, schema)), None)
        if at is None:
            groups.append((schema, files))
        else:
            groups[at] = (extend_schema(groups[at][0], schema), groups[at][1] + files)
    return groups


def land_files(spark: SparkSession, ds: Dataset, wh: Warehouse, paths: list[str], batch_id: int) -> None:
    """Write one micro-batch of files, the oldest first, to bronze."""
    target = f"{wh.table_dir('bronze', ds.name)}/b{batch_id:010d}"
    if not paths or path_exists(spark, target):
        return
    groups = agreeing_files(spark, paths, ds.fmt)
    newest = spark.read.format(ds.fmt).load(paths[-1]).schema
    tracked = track_schema(spark, wh.schema_dir(ds.name), source_order(newest, [schema for schema, _ in groups]))
    tables = [conform(spark.read.schema(schema).format(ds.fmt).load(files), tracked) for schema, files in groups]
    rows = reduce(DataFrame.unionAll, tables)
    append_batch(spark, rows, wh.table_dir("bronze", ds.name), batch_id)


def start_ingest(spark: SparkSession, ds: Dataset, wh: Warehouse) -> StreamingQuery:
    """Start landing the dataset's new files in ``bronze/<name>``; returns the query."""

    def land(batch: DataFrame, batch_id: int) -> None:
        files = batch.orderBy("modificationTime", "path").collect()
        land_files(spark, ds, wh, [file["path"] for file in files], batch_id)

    listing = "path string, modificationTime timestamp, length bigint, content binary"
    files = (
        spark.readStream.format("binaryFile")
        .schema(listing)
        .option("maxFilesPerTrigger", ds.max_files_per_trigger)
        .load(ds.source)
        .select("path", "modificationTime")
    )
    return start_available(files.writeStream.foreachBatch(land), wh.checkpoint(f"bronze_{ds.name}"))


def bronze_table_name(ds_name: str) -> str:
    return f"bronze.{ds_name}"


def register_bronze(spark: SparkSession, name: str, wh: Warehouse) -> None:
    """Name the bronze folder with the tracked schema (source order, then the rescue column)."""
    schema = load_schema(spark, wh.schema_dir(name)).add(RESCUE_COLUMN, "string", True)
    register_stream_table(spark, bronze_table_name(name), wh.table_dir("bronze", name), schema)
