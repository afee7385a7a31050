from strata.plans.buyers import MONTHLY_BUYERS, add_buyers
from strata.queries.common import silver_orders
from strata.session import new_run_root
from strata.sources.tables import Warehouse


def test_repeated_orders_change_no_sketch(spark, data_root):
    orders, wh = silver_orders(spark, f"{data_root}/sf0.001"), Warehouse(new_run_root(spark, "buyers"))
    sketches = []
    for _ in range(2):
        add_buyers(spark, wh, orders)
        rows = spark.read.table(MONTHLY_BUYERS).selectExpr("month", "hll_sketch_estimate(sketch)").collect()
        sketches.append(sorted(map(tuple, rows)))
    assert sketches[0] == sketches[1]
