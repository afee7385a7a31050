"""Tracked source schemas: inferred once, saved between runs, extended when columns appear.

The schema of a dataset is kept as versioned JSON text under the dataset's schema folder.
Ingestion compares it with the new files of each batch only; files that have landed are never
inspected again.  New source columns are added at their source position; existing columns keep
their type, so earlier bronze files (read by column name) never need rewriting.  Names that
differ only in case are one column.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from strata.sources.tables import list_subdirs, path_exists

RESCUE_COLUMN = "_rescued_data"


def load_schema(spark: SparkSession, schema_dir: str) -> StructType | None:
    versions = sorted(
        n for n in list_subdirs(spark, schema_dir)
        if n.startswith("v") and path_exists(spark, f"{schema_dir}/{n}/_SUCCESS")
    )
    if not versions:
        return None
    text = spark.read.text(f"{schema_dir}/{versions[-1]}").first()[0]
    return StructType.fromJson(json.loads(text))


def save_schema(spark: SparkSession, schema_dir: str, schema: StructType) -> None:
    versions = [n for n in list_subdirs(spark, schema_dir) if n.startswith("v")]
    path = f"{schema_dir}/v{len(versions) + 1:08d}"
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(path)


def source_order(newest: StructType, seen: Sequence[StructType]) -> StructType:
    """All columns of the schemas ``seen``, in the column order of the newest file.

    If the schemas disagree on a column's type, the first one that has the column decides.
    """
    merged = None
    for schema in seen:
        merged = extend_schema(merged, schema)
    types = {f.name.lower(): f.dataType for f in merged.fields}
    ordered = StructType([StructField(f.name, types[f.name.lower()], True) for f in newest.fields])
    return extend_schema(ordered, merged)


def extend_schema(tracked: StructType | None, seen: StructType) -> StructType:
    """Tracked columns keep their types; columns only ``seen`` has are added.

    A new column is placed right after the column that precedes it in ``seen``, so the
    tracked order is the source order whichever file first showed the column.
    """
    if tracked is None:
        return StructType([StructField(f.name, f.dataType, True) for f in seen.fields])
    fields = list(tracked.fields)
    for i, f in enumerate(seen.fields):
        if any(t.name.lower() == f.name.lower() for t in fields):
            continue
        at = 0
        for prev in reversed(seen.fields[:i]):
            idx = next((j for j, t in enumerate(fields) if t.name.lower() == prev.name.lower()), None)
            if idx is not None:
                at = idx + 1
                break
        fields.insert(at, StructField(f.name, f.dataType, True))
    return StructType(fields)


def track_schema(spark: SparkSession, schema_dir: str, seen: StructType) -> StructType:
    """Load the tracked schema, extend it with the schema ``seen``, save it if it changed."""
    tracked = load_schema(spark, schema_dir)
    extended = extend_schema(tracked, seen)
    if extended != tracked:
        save_schema(spark, schema_dir, extended)
    return extended


def schema_rows(dataset: str, schema: StructType) -> list[tuple[str, str, int, str]]:
    """(dataset, column_name, position, data_type) for every tracked source column."""
    return [
        (dataset, f.name, i + 1, f.dataType.simpleString())
        for i, f in enumerate(schema.fields)
        if f.name != RESCUE_COLUMN
    ]
