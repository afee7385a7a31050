"""Catalog tables over Parquet folders, with versioned publishing for rewritten tables.

Parquet folders cannot be overwritten while they are read, and a failed overwrite would
leave a table empty.  A table that is rewritten (a dimension after an upsert, the fact) is
therefore written to a new version folder ``<root>/v<NNNNNNNN>`` and the catalog entry is
repointed to it only after the write has committed (``_SUCCESS`` exists).  A new session
re-attaches the highest committed version.  This assumes one writer per table.

Append-only tables (bronze, silver, the product stage) live in one folder each.  Silver is
written by a stream sink, whose log hides files of an uncommitted micro-batch; the others add each
micro-batch as a whole folder.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import file_system

LAYERS = ("bronze", "silver", "gold")
_VERSION = re.compile(r"^v(\d{8})$")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse under a root folder, and its cleaning rules.

    Silver tables hold the rows that were cleaned under one set of rules.  To change a rule for
    rows that are stored already, raise ``silver_version`` with it: silver is then built anew
    from bronze in folders of its own, and later jobs take all of its rows again.
    """

    root: str
    silver_version: int = 1
    month_first_dates: bool = False

    def _silver(self) -> str:
        return "silver" if self.silver_version == 1 else f"silver-{self.silver_version}"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{self._silver() if layer == 'silver' else layer}/{name}"

    def checkpoint(self, name: str) -> str:
        folder = "_checkpoints" if name.startswith("bronze") or self.silver_version == 1 else f"_checkpoints-{self._silver()}"
        return f"{self.root}/{folder}/{name}"

    def schema_dir(self, dataset: str) -> str:
        return f"{self.root}/_schemas/{dataset}"


def ensure_databases(spark: SparkSession, layers=LAYERS) -> None:
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fail if that did not happen."""
    fs, path = file_system(spark, source)
    if not fs.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{source} could not be renamed to {target}")


def append_batch(spark: SparkSession, rows: DataFrame, folder: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to a table, as the folder ``b<batch id>``.

    A batch that is there already is complete and stays as it is, so replays add nothing.
    """
    target = f"{folder}/b{batch_id:010d}"
    if path_exists(spark, target):
        return
    hidden = f"{folder}/_b{batch_id:010d}"
    rows.write.mode("overwrite").parquet(hidden, compression="zstd")
    move_folder(spark, hidden, target)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def has_files(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return any(s.isFile() for s in fs.listStatus(jpath))


def table_exists(spark: SparkSession, name: str) -> bool:
    return bool(spark.catalog.tableExists(name))


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Name a committed folder in the catalog, or repoint an existing name to it."""
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if table_exists(spark, name):
        new_schema = spark.read.format(fmt).load(path).schema
        if spark.read.table(name).schema == new_schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        # The schema grew: re-create the external entry (the files are untouched).
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")


def register_stream_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Name an append-only folder, whose batches may lie in folders of their own.

    The entry is created again only if the schema has changed; the files are untouched.
    """
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if table_exists(spark, name):
        same_place = _plain(table_location(spark, name) or "") == _plain(path)
        if same_place and spark.read.table(name).schema == schema:
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, recursiveFileLookup="true")


def table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_subdirs(spark, root):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/v{versions[-1]:08d}" if versions else None


def attach_table(spark: SparkSession, name: str, root: str) -> bool:
    """Register the latest committed version of a published table; False if none exists."""
    path = current_version_path(spark, root)
    if path is None:
        return False
    register_table(spark, name, path)
    return True


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "")


def owned_table_exists(spark: SparkSession, name: str, root: str) -> bool:
    """Whether table ``name`` exists with its data under ``root``.

    A catalog entry pointing elsewhere (another warehouse in the same session) does not
    count; the latest committed version under ``root`` is attached if there is one.
    """
    if table_exists(spark, name):
        location = table_location(spark, name) or ""
        if _plain(location).startswith(_plain(root)):
            return True
    return attach_table(spark, name, root)


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the next version of table ``name`` and repoint the name to it.

    If the write fails the catalog still names the previous version, which stays readable.
    """
    versions = [int(m.group(1)) for n in list_subdirs(spark, root) if (m := _VERSION.match(n))]
    path = f"{root}/v{(max(versions) + 1 if versions else 1):08d}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register_table(spark, name, path)
    return path


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database as (namespace, table_name); temporary views are left out."""
    rows = spark.sql(f"SHOW TABLES IN {database}").filter(~F.col("isTemporary"))
    return rows.select(F.col("namespace"), F.lower(F.col("tableName")).alias("table_name"))
