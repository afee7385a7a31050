"""Estimating queries checked against exact answers computed with Spark."""

import math

from strata.queries import customers


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {r.domains: r.approx_customers for r in customers.approx_distinct_customers_by_domain(spark, sf001).collect()}
    exact = {r.domains: r.customers for r in customers.customers_by_clean_domain(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n
