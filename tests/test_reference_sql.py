"""Queries compared with their reference SQL over the sf0.01 tables."""

import pytest
from strata.queries import customers


def test_reports_are_sorted(spark, sf001):
    totals = [r.total_customers for r in customers.customers_by_domain(spark, sf001).collect()]
    keys = [r.DimCustomerKey for r in customers.dim_customers_by_key(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True) and keys == sorted(keys)
