"""Data-quality expectations: named SQL rules that drop, report or quarantine rows.

A rule is a SQL predicate.  A row passes only when the predicate is TRUE; a predicate that
evaluates to NULL fails.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The product rules of the gold layer: a product needs an id and a name.
PRODUCT_RULES: dict[str, str] = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}


def rule_passes(predicate: str) -> Column:
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_rules_pass(rules: Mapping[str, str]) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & rule_passes(predicate)
    return cond


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep the rows that pass every rule; works on batch and streaming DataFrames."""
    return df.filter(all_rules_pass(rules))


def failed_rules(rules: Mapping[str, str]) -> Column:
    """Array of the names of the rules a row fails, in ascending name order."""
    flags = [F.when(~rule_passes(rules[name]), F.lit(name)) for name in sorted(rules)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine(df: DataFrame, rules: Mapping[str, str], name: str = "failed_rules") -> DataFrame:
    """Rows failing at least one rule, with the names of the failed rules."""
    return df.filter(~all_rules_pass(rules)).withColumn(name, failed_rules(rules))


def expectation_report(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: rule, predicate, failed_rows, checked_rows, from a single scan."""
    names = sorted(rules)
    aggs = [F.count(F.lit(1)).alias("checked_rows")] + [
        F.count_if(~rule_passes(rules[n])).alias(f"failed_{i}") for i, n in enumerate(names)
    ]
    totals = df.agg(*aggs)
    per_rule = F.array(
        *[
            F.struct(
                F.lit(n).alias("rule"),
                F.lit(rules[n]).alias("predicate"),
                F.col(f"failed_{i}").alias("failed_rows"),
                F.col("checked_rows").alias("checked_rows"),
            )
            for i, n in enumerate(names)
        ]
    )
    return totals.select(F.inline(per_rule))
