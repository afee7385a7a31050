"""Check that every source row reached bronze and silver, file by file."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.fingerprint import compare_by_group
from strata.plans.silver import bronze_as_batch


@dataclass(frozen=True)
class Layers:
    """A dataset as it was sent, in bronze and in silver, and the rule that makes silver rows."""

    source: DataFrame
    bronze: DataFrame
    silver: DataFrame
    clean: Callable[[DataFrame], DataFrame]


def reconcile(datasets: Mapping[str, Layers]) -> DataFrame:
    """One row for each dataset and source file: its rows in each layer, and whether silver holds
    exactly the rows that cleaning the source gives."""
    reports = []
    for name, layers in datasets.items():
        sides = {
            "source": layers.source,
            "bronze": layers.bronze,
            "silver": layers.silver,
            "cleaned": layers.clean(bronze_as_batch(layers.source)),
        }
        report = compare_by_group(sides, "source_file", "cleaned", "silver")
        reports.append(report.select(F.lit(name).alias("dataset"), "source_file", "source_rows", "bronze_rows", "silver_rows", "unchanged"))
    return reduce(DataFrame.unionAll, reports)
