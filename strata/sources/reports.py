"""Reports on what ingestion landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.schema_tracking import RESCUE_COLUMN


def arrival_report(bronze: DataFrame, dataset: str) -> DataFrame:
    """Rows, filled values and rescued values for each source file and column of a bronze table."""
    names = [name for name in bronze.columns if name != RESCUE_COLUMN]
    rescued = F.from_json(RESCUE_COLUMN, F.lit("map<string,string>"))
    counts = []
    for name in names:
        counts += [F.count(name).alias(f"filled_{name}"), F.count(rescued[name]).alias(f"rescued_{name}")]
    files = bronze.groupBy("source_file").agg(F.count("*").alias("rows"), *counts)
    columns = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"filled_{n}").alias("filled"), F.col(f"rescued_{n}").alias("rescued"))
        for n in names
    ]
    listed = files.select(F.lit(dataset).alias("dataset"), "source_file", "rows", F.explode(F.array(*columns)).alias("found"))
    return listed.select("dataset", "source_file", "found.column_name", "rows", "found.filled", "found.rescued")
