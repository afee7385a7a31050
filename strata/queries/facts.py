"""Fact queries: key resolution, fact loads and the star-schema reports."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_month_text
from strata.operators.cleaning import region_state_map
from strata.operators.joins import null_safe_condition
from strata.operators.ranking import top_n_per_group
from strata.operators.scd import current_versions
from strata.operators.versions import join_valid_version
from strata.plans.gold import (
    CUSTOMER_SK,
    DIM_CUSTOMERS,
    FACT_GRAIN,
    PRODUCT_SK,
    customer_history,
    fact_grains,
    fact_rows,
    fact_table,
    fill_fact_keys,
    load_customer_dimension,
    load_fact,
    product_history,
    resolve_fact_keys,
    validated_products,
)
from strata.plans.star_totals import star_totals, update_totals
from strata.plans.warehouse import landed_datasets, run_bronze, run_silver
from strata.queries.common import (
    FACT_FIRST_LOAD_CUTOFF,
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    initial_customer_dimension,
    instant,
    loaded_customer_dimension,
    product_dimension,
    silver_customers,
    silver_orders,
    silver_products,
    silver_regions,
)
from strata.session import new_run_root, stored
from strata.sources.tables import Warehouse


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the order fact, without dimension keys."""
    return fact_grains(silver_orders(spark, data_dir))


def _dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = stored(loaded_customer_dimension(spark, data_dir), "dimcustomers")
    return customers, stored(product_dimension(spark, data_dir), "dimproducts")


def fact_orders_resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its dimension keys."""
    return resolve_fact_keys(silver_orders(spark, data_dir), *_dimensions(spark, data_dir))


def fact_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create gold.factorders from all silver orders."""
    wh = Warehouse(new_run_root(spark, "factorders"))
    return load_fact(spark, wh, silver_orders(spark, data_dir), *_dimensions(spark, data_dir))


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders landed before 2024, then upsert the rest into the existing fact."""
    wh = Warehouse(new_run_root(spark, "factorders"))
    dimensions, orders = _dimensions(spark, data_dir), silver_orders(spark, data_dir)
    early = F.col("landed_at") < instant(FACT_FIRST_LOAD_CUTOFF)
    load_fact(spark, wh, orders.filter(early), *dimensions)
    return load_fact(spark, wh, orders.filter(~early), *dimensions)


def star_revenue_kept_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals as they stand after each of three loads, corrected by what a load changes."""
    wh = Warehouse(new_run_root(spark, "star_totals"))
    after_runs, since = [], None
    for run, until in enumerate((FIRST_LOAD_TIME, FACT_FIRST_LOAD_CUTOFF, None), 1):
        landed = F.lit(True) if until is None else F.col("landed_at") < instant(until)
        new = landed if since is None else landed & (F.col("landed_at") >= instant(since))
        load_customer_dimension(spark, wh, silver_customers(spark, data_dir).filter(new), instant(until or SECOND_LOAD_TIME))
        customers = spark.read.table(DIM_CUSTOMERS)
        history = product_history(validated_products(silver_products(spark, data_dir).filter(landed)))
        products = stored(current_versions(history), "current-products")
        load_fact(spark, wh, silver_orders(spark, data_dir).filter(new), customers, products)
        update_totals(spark, wh, customers, products)
        after_runs.append(star_totals(spark, wh).select(F.lit(run).alias("run"), "*"))
        since = until
    return reduce(DataFrame.unionAll, after_runs)


def fact_orders_fill_late_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all orders against the early dimensions, then fill in keys that arrive later.

    ``filled_late`` marks the rows that got a key in the second step.
    """
    wh = Warehouse(new_run_root(spark, "factorders"))
    early = F.col("landed_at") < instant(FIRST_LOAD_TIME)
    customers = stored(initial_customer_dimension(spark, data_dir), "dimcustomers")
    products = stored(product_history(validated_products(silver_products(spark, data_dir).filter(early))), "dimproducts")
    fact = load_fact(spark, wh, silver_orders(spark, data_dir), customers, products)
    before = stored(fact.select(*FACT_GRAIN, F.col(CUSTOMER_SK).alias("_customer"), F.col(PRODUCT_SK).alias("_product")), "early-keys")
    fill_fact_keys(spark, wh, *_dimensions(spark, data_dir))
    fact = fact_table(spark, wh)
    filled = (F.col("_customer").isNull() & F.col(CUSTOMER_SK).isNotNull()) | (F.col("_product").isNull() & F.col(PRODUCT_SK).isNotNull())
    joined = fact.join(before, null_safe_condition(fact, before, FACT_GRAIN))
    return joined.select(*[fact[c] for c in fact.columns], filled.alias("filled_late"))


def fact_orders_replay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact, then clean the stored bronze orders again with month-first dates allowed."""
    wh = Warehouse(new_run_root(spark, "replay"))
    dimensions = _dimensions(spark, data_dir)
    run_bronze(spark, wh, landed_datasets(data_dir, ["orders"]))
    widened = replace(wh, silver_version=2, month_first_dates=True)
    for rules in (wh, widened):
        (silver_name,) = run_silver(spark, rules, ["orders"])
        load_fact(spark, rules, spark.read.table(silver_name), *dimensions)
    return fact_table(spark, widened)


def fact_orders_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose customer or product is unknown to its dimension."""
    rows = fact_rows(silver_orders(spark, data_dir), *_dimensions(spark, data_dir))
    missing = (
        F.when(F.col(PRODUCT_SK).isNotNull(), "customer")
        .when(F.col(CUSTOMER_SK).isNotNull(), "product")
        .otherwise("both")
    )
    unmatched = rows.filter(F.col(CUSTOMER_SK).isNull() | F.col(PRODUCT_SK).isNull())
    return unmatched.select(*FACT_GRAIN, missing.alias("missing"))


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with the product version valid at its order time."""
    rows = order_lines(spark, data_dir).select(*FACT_GRAIN, "order_date", "total_amount")
    attributes = {"product_name": "product_name", "brand": "brand", "price": "price_at_order"}
    return join_valid_version(rows, product_dimension(spark, data_dir), "product_id", "order_date", attributes)


def star_revenue_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year, customer state and product category as they were at order time."""
    rows = order_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    rows = rows.select("year", "customer_id", "product_id", "order_date", "total_amount")
    placed = join_valid_version(rows, customer_history(silver_customers(spark, data_dir)), "customer_id", "order_date", {"state": "state"})
    placed = join_valid_version(placed, product_dimension(spark, data_dir), "product_id", "order_date", {"category": "category"})
    return placed.groupBy("year", "state", "category").agg(F.count("*").alias("order_lines"), F.sum("total_amount").alias("revenue"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, revenue and first and last order of every customer."""
    rows = order_lines(spark, data_dir).filter(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def star_revenue_by_year_domain_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by order year, customer email domain and current product brand.

    The fact is aggregated to (year, customer, product) before the dimension joins, so the
    joins see one row per combination instead of one per order line.
    """
    partial = (
        order_lines(spark, data_dir)
        .filter(F.col("year").isNotNull())
        .groupBy("year", "customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_revenue"))
    )
    customers = loaded_customer_dimension(spark, data_dir).select("customer_id", "domains")
    products = current_versions(product_dimension(spark, data_dir)).select("product_id", "brand")
    joined = partial.join(customers, "customer_id").join(products, "product_id")
    return joined.groupBy("year", "domains", "brand").agg(
        F.sum("_lines").cast("bigint").alias("order_lines"), F.sum("_revenue").alias("revenue")
    )


#: The columns that the sales cube totals, by the flag that tells it.
CUBE = {"all_years": "year", "all_states": "state", "all_categories": "category"}


def _with_subtotals(cells: Column) -> Column:
    """All cells of the cube to which an array of its finest cells belongs, each once."""

    def at_level(totals: tuple[bool, ...]) -> Column:
        flags = [F.lit(total).alias(flag) for flag, total in zip(CUBE, totals)]
        return F.transform(
            cells,
            lambda cell: F.struct(*flags, *[F.when(F.lit(not total), cell[c]).alias(c) for c, total in zip(CUBE.values(), totals)]),
        )

    return F.flatten(F.array(*[F.array_distinct(at_level(totals)) for totals in product((False, True), repeat=len(CUBE))]))


def distinct_in_cube(lines: DataFrame, key: str) -> DataFrame:
    """How many different ``key``, NULL left out, each cell of the cube has, as ``n``.

    The few cells of a key are collected first, so the levels multiply no shuffled or stored row.
    """
    cells = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE.values())).alias("cells"))
    return cells.select(F.inline(_with_subtotals(F.col("cells")))).groupBy(*CUBE, *CUBE.values()).agg(F.count("*").alias("n"))


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by year, customer state and product category, with every subtotal and the total.

    Lines and revenue are summed for the finest cells before these are repeated for the levels.
    """
    customers = stored(loaded_customer_dimension(spark, data_dir).select("customer_id", "state"), "customer-states")
    products = stored(current_versions(product_dimension(spark, data_dir)).select("product_id", "category"), "product-categories")
    facts = order_lines(spark, data_dir).select("year", "order_id", "customer_id", "product_id", "total_amount")
    lines = facts.join(customers, "customer_id", "left").join(products, "product_id", "left").drop("product_id")
    lines = stored(lines, "cube-lines")
    cells = lines.groupBy(*CUBE.values()).agg(F.count("*").alias("order_lines"), F.sum("total_amount").alias("revenue"))
    counted = [
        distinct_in_cube(lines, key).withColumnRenamed("n", name)
        for key, name in (("order_id", "orders"), ("customer_id", "customers"))
    ]
    summed = cells.select("order_lines", "revenue", F.inline(_with_subtotals(F.array(F.struct(*CUBE.values())))))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [summed, *counted])
    measures = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("order_lines", "orders", "customers")]
    return parts.groupBy(*CUBE, *CUBE.values()).agg(*measures, F.sum("revenue").alias("revenue"))


def revenue_by_channel_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = order_lines(spark, data_dir).filter(F.col("year").isNotNull())
    return rows.groupBy("year", "channel").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("total_amount").alias("revenue")
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sales region and year; a state listed by two regions counts in both."""
    partial = (
        order_lines(spark, data_dir)
        .filter(F.col("year").isNotNull())
        .groupBy("customer_id", "year")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_revenue"))
    )
    states = loaded_customer_dimension(spark, data_dir).select("customer_id", "state")
    regions = region_state_map(silver_regions(spark, data_dir))
    with_state = partial.join(states, "customer_id", "left")
    placed = with_state.join(regions, "state", "left")
    return placed.groupBy("region_id", "region", "year").agg(
        F.sum("_lines").cast("bigint").alias("order_lines"), F.sum("_revenue").alias("revenue")
    )


def top_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = (
        order_lines(spark, data_dir)
        .filter(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("year", "customer_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    return top_n_per_group(totals, ["year"], order, 10, "rank").select(
        "year", "rank", "customer_id", "revenue", "orders"
    )


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = (
        order_lines(spark, data_dir)
        .filter(F.col("year").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("year", "product_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("order_lines"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return top_n_per_group(totals, ["year"], order, 10, "rank").select(
        "year", "rank", "product_id", "revenue", "order_lines"
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = order_lines(spark, data_dir).filter(F.col("order_date").isNotNull())
    return rows.groupBy(utc_month_text("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"),
    )


def region_state_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_state_map(silver_regions(spark, data_dir))
