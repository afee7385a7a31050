"""Reference SQL (DuckDB dialect) stating what several queries return.

The raw tables are expected as views named after them (``raw_orders``, ``raw_customers``,
``raw_products``, ``raw_regions``).  Tests run these statements and compare their rows with
the Spark queries.  They restate each definition plainly: whole-table windows and joins
that are fine on one machine, not plans meant for a cluster.
"""

# Silver orders: order date text parsed as UTC (NULL when it does not parse) plus its year.
SILVER_ORDERS = r"""
SELECT order_id, customer_id, product_id,
       CASE
         WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(order_date, '%Y-%m-%d')
         WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?')
           THEN try_strptime(replace(order_date, 'Z', ''), '%Y-%m-%dT%H:%M:%S')
       END AS order_date,
       total_amount, channel, landed_at, source_file
FROM raw_orders
"""

SILVER_ORDERS_WITH_YEAR = f"""
SELECT *, CAST(year(order_date) AS INTEGER) AS year FROM ({SILVER_ORDERS})
"""

# Silver customers: domain is the second @-separated piece, full name joins the parts.
SILVER_CUSTOMERS = """
SELECT customer_id, email, city, state, updated_at, landed_at, source_file,
       CASE WHEN len(string_split(email, '@')) >= 2 THEN string_split(email, '@')[2] END AS domains,
       first_name || ' ' || last_name AS full_name
FROM raw_customers
"""

SILVER_PRODUCTS = """
SELECT product_id, product_name, brand, category, price, updated_at, landed_at, source_file,
       price * 0.90 AS discounted_price
FROM raw_products
"""

ORDERS_RANKINGS_BY_YEAR = f"""
SELECT *,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS flag,
  CAST(rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS rank_flag,
  CAST(row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST,
        order_id ASC NULLS LAST, product_id ASC NULLS LAST, landed_at ASC NULLS LAST,
        source_file ASC NULLS LAST) AS INTEGER) AS row_flag
FROM ({SILVER_ORDERS_WITH_YEAR})
"""

TOP_ORDERS_PER_YEAR = f"""
SELECT year, row_flag, order_id, customer_id, product_id, total_amount
FROM ({ORDERS_RANKINGS_BY_YEAR}) WHERE year IS NOT NULL AND row_flag <= 10
"""

CUSTOMER_LATEST_RECORD = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
      email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
  FROM ({SILVER_CUSTOMERS}) WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""

_LATEST_BATCH = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
      email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
  FROM ({silver}) WHERE customer_id IS NOT NULL AND {cond})
WHERE rn = 1
"""
_BATCH1 = _LATEST_BATCH.format(silver=SILVER_CUSTOMERS, cond="landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'")
_BATCH2 = _LATEST_BATCH.format(silver=SILVER_CUSTOMERS, cond="landed_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'")

DIM_CUSTOMERS_INITIAL_LOAD = f"""
SELECT customer_id, email, city, state, domains, full_name,
       CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS DimCustomerKey,
       TIMESTAMP '2023-01-01 00:00:00' AS update_date
FROM ({_BATCH1})
"""

DIM_CUSTOMERS_INCREMENTAL_LOAD = f"""
WITH d AS ({DIM_CUSTOMERS_INITIAL_LOAD}), b AS ({_BATCH2}),
     m AS (SELECT coalesce(max(DimCustomerKey), 0) AS mx FROM d)
SELECT * FROM d WHERE customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL
SELECT b.customer_id, b.email, b.city, b.state, b.domains, b.full_name, d.DimCustomerKey,
       TIMESTAMP '2025-01-01 00:00:00'
FROM b JOIN d USING (customer_id)
UNION ALL
SELECT b.customer_id, b.email, b.city, b.state, b.domains, b.full_name,
       CAST(m.mx + row_number() OVER (ORDER BY b.customer_id) AS BIGINT),
       TIMESTAMP '2025-01-01 00:00:00'
FROM b CROSS JOIN m WHERE b.customer_id NOT IN (SELECT customer_id FROM d)
"""

ASSIGN_CUSTOMER_KEYS = f"""
WITH d AS ({DIM_CUSTOMERS_INITIAL_LOAD}), b AS ({_BATCH2})
SELECT customer_id,
       CAST((SELECT coalesce(max(DimCustomerKey), 0) FROM d) + row_number() OVER (ORDER BY customer_id) AS BIGINT)
         AS DimCustomerKey
FROM b WHERE customer_id NOT IN (SELECT customer_id FROM d)
"""

_VALID_PRODUCT_CHANGES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, updated_at ORDER BY
      landed_at DESC NULLS LAST, source_file DESC NULLS LAST, product_name DESC NULLS LAST,
      brand DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM ({SILVER_PRODUCTS})
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1
"""

DIM_PRODUCTS_SCD2 = f"""
WITH c AS (
  SELECT *, lag(struct_pack(product_name, brand, category, price, discounted_price))
              OVER (PARTITION BY product_id ORDER BY updated_at) AS prev,
            row_number() OVER (PARTITION BY product_id ORDER BY updated_at) AS pos
  FROM ({_VALID_PRODUCT_CHANGES})),
v AS (
  SELECT * FROM c
  WHERE pos = 1
     OR NOT (product_name IS NOT DISTINCT FROM prev.product_name
         AND brand IS NOT DISTINCT FROM prev.brand
         AND category IS NOT DISTINCT FROM prev.category
         AND price IS NOT DISTINCT FROM prev.price
         AND discounted_price IS NOT DISTINCT FROM prev.discounted_price))
SELECT product_id, product_name, brand, category, price, discounted_price,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

FACT_ORDERS_LOAD = f"""
WITH s AS ({SILVER_ORDERS_WITH_YEAR}),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, product_id ORDER BY
        landed_at DESC NULLS LAST, total_amount DESC NULLS LAST, source_file DESC NULLS LAST,
        order_date DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM s) WHERE rn = 1),
dc AS ({DIM_CUSTOMERS_INCREMENTAL_LOAD}),
dp AS (SELECT DISTINCT product_id FROM ({DIM_PRODUCTS_SCD2}))
SELECT dedup.*, dc.DimCustomerKey, dp.product_id AS DimProductKey
FROM dedup
LEFT JOIN dc ON dedup.customer_id = dc.customer_id
LEFT JOIN dp ON dedup.product_id = dp.product_id
"""

MONTHLY_REVENUE = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_lines,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue
FROM ({FACT_ORDERS_LOAD}) WHERE order_date IS NOT NULL GROUP BY 1
"""

REVENUE_BY_CHANNEL_YEAR = f"""
SELECT year, channel, count(*) AS order_lines, sum(total_amount) AS revenue
FROM ({FACT_ORDERS_LOAD}) WHERE year IS NOT NULL GROUP BY 1, 2
"""

ORDERS_BAD_DATES = f"""
SELECT r.order_id, r.customer_id, r.product_id, r.order_date, r.total_amount, r.landed_at, r.source_file,
       CASE WHEN r.order_date IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM raw_orders r
WHERE NOT coalesce(
  (regexp_full_match(r.order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime(r.order_date, '%Y-%m-%d') IS NOT NULL)
  OR (regexp_full_match(r.order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
      AND try_strptime(r.order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  OR (regexp_full_match(r.order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z?')
      AND try_strptime(replace(r.order_date, 'Z', ''), '%Y-%m-%dT%H:%M:%S') IS NOT NULL), false)
"""

LATE_ARRIVING_ORDERS = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_lines,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(order_date) > 604800000000) AS late_lines,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(order_date)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM ({SILVER_ORDERS}) WHERE order_date IS NOT NULL GROUP BY 1
"""

ORDERS_DUPLICATE_REPORT = f"""
WITH s AS ({SILVER_ORDERS_WITH_YEAR}),
d AS (SELECT DISTINCT * FROM s)
SELECT g.order_id, g.customer_id, g.product_id, g.rows, g.distinct_amounts, g.rows - dd.n AS exact_repeats
FROM (SELECT order_id, customer_id, product_id, count(*) AS rows,
             count(DISTINCT total_amount) AS distinct_amounts
      FROM s GROUP BY ALL) g
JOIN (SELECT order_id, customer_id, product_id, count(*) AS n FROM d GROUP BY ALL) dd
  ON g.order_id IS NOT DISTINCT FROM dd.order_id AND g.customer_id IS NOT DISTINCT FROM dd.customer_id
 AND g.product_id IS NOT DISTINCT FROM dd.product_id
WHERE g.rows > 1
"""

REGION_STATE_MAP = """
SELECT DISTINCT region_id, region, unnest(states) AS state FROM raw_regions
"""

PRODUCTS_QUARANTINE = f"""
SELECT *, list_filter([CASE WHEN product_id IS NULL THEN 'rule1' END,
                       CASE WHEN product_name IS NULL THEN 'rule2' END], lambda x: x IS NOT NULL) AS failed_rules
FROM ({SILVER_PRODUCTS}) WHERE product_id IS NULL OR product_name IS NULL
"""

PRODUCTS_NULLS_HANDLED = f"""
SELECT product_id, product_name, coalesce(brand, 'Unknown') AS brand, coalesce(category, 'Unknown') AS category,
       price, updated_at, landed_at, source_file, discounted_price
FROM ({SILVER_PRODUCTS}) WHERE product_id IS NOT NULL AND product_name IS NOT NULL
"""

_CUSTOMER_CHANGES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY
      landed_at DESC NULLS LAST, source_file DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
      state DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
  FROM ({SILVER_CUSTOMERS}) WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)
WHERE rn = 1
"""

DIM_CUSTOMERS_SCD2 = f"""
WITH c AS (
  SELECT *, struct_pack(email, city, state, domains, full_name) AS now,
            lag(struct_pack(email, city, state, domains, full_name)) OVER w AS prev, row_number() OVER w AS pos
  FROM ({_CUSTOMER_CHANGES}) WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
v AS (SELECT * FROM c WHERE pos = 1 OR now IS DISTINCT FROM prev)
SELECT customer_id, email, city, state, domains, full_name, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
"""

FACT_ORDERS_REPLAY_DATES = FACT_ORDERS_LOAD.replace(
    "CASE\n",
    r"""CASE
         WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')
""",
    1,
)

FACT_ORDERS_RESOLVE_KEYS = f"""
SELECT s.*, dc.DimCustomerKey, dp.product_id AS DimProductKey
FROM ({SILVER_ORDERS_WITH_YEAR}) s
LEFT JOIN ({DIM_CUSTOMERS_INCREMENTAL_LOAD}) dc ON s.customer_id = dc.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM ({DIM_PRODUCTS_SCD2})) dp ON s.product_id = dp.product_id
"""

FACT_ORDERS_UNMATCHED = f"""
SELECT order_id, customer_id, product_id,
       CASE WHEN DimProductKey IS NOT NULL THEN 'customer' WHEN DimCustomerKey IS NOT NULL THEN 'product'
            ELSE 'both' END AS missing
FROM ({FACT_ORDERS_LOAD}) WHERE DimCustomerKey IS NULL OR DimProductKey IS NULL
"""

# A key is filled late if its dimension record landed after the first load.
FACT_ORDERS_FILL_LATE_KEYS = f"""
SELECT f.*,
       (DimCustomerKey IS NOT NULL AND customer_id NOT IN (
          SELECT customer_id FROM raw_customers WHERE landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'))
    OR (DimProductKey IS NOT NULL AND product_id NOT IN (
          SELECT product_id FROM ({_VALID_PRODUCT_CHANGES.replace("updated_at IS NOT NULL)", "updated_at IS NOT NULL AND landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00')")}))) AS filled_late
FROM ({FACT_ORDERS_LOAD}) f
"""

FACT_ORDERS_POINT_IN_TIME = f"""
SELECT f.order_id, f.customer_id, f.product_id, f.order_date, f.total_amount,
       p.product_name, p.brand, p.price AS price_at_order
FROM ({FACT_ORDERS_LOAD}) f
LEFT JOIN ({DIM_PRODUCTS_SCD2}) p ON f.product_id = p.product_id
 AND epoch_us(p.valid_from) <= epoch_us(f.order_date)
 AND (p.valid_to IS NULL OR epoch_us(f.order_date) < epoch_us(p.valid_to))
"""

STAR_REVENUE_AT_ORDER_TIME = f"""
SELECT f.year, c.state, p.category, count(*) AS order_lines, sum(f.total_amount) AS revenue
FROM ({FACT_ORDERS_LOAD}) f
LEFT JOIN ({DIM_PRODUCTS_SCD2}) p ON f.product_id = p.product_id
 AND epoch_us(p.valid_from) <= epoch_us(f.order_date)
 AND (p.valid_to IS NULL OR epoch_us(f.order_date) < epoch_us(p.valid_to))
LEFT JOIN ({DIM_CUSTOMERS_SCD2}) c ON f.customer_id = c.customer_id
 AND epoch_us(c.valid_from) <= epoch_us(f.order_date)
 AND (c.valid_to IS NULL OR epoch_us(f.order_date) < epoch_us(c.valid_to))
WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3
"""

_STAR = f"""
SELECT f.*, c.state, c.domains, p.category, p.brand
FROM ({FACT_ORDERS_LOAD}) f
LEFT JOIN ({DIM_CUSTOMERS_INCREMENTAL_LOAD}) c ON f.customer_id = c.customer_id
LEFT JOIN (SELECT * FROM ({DIM_PRODUCTS_SCD2}) WHERE is_current) p ON f.product_id = p.product_id
"""

STAR_REVENUE_CUBE = f"""
SELECT grouping(year) = 1 AS all_years, grouping(state) = 1 AS all_states, grouping(category) = 1 AS all_categories,
       year, state, category, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
FROM ({_STAR}) GROUP BY CUBE (year, state, category)
"""

# Three loads; each total is computed anew from all rows landed by then.  A customer's state is that
# of the latest load that holds the customer.
STAR_REVENUE_KEPT_CURRENT = f"""
WITH loads AS (
  SELECT * FROM (VALUES
    (1, TIMESTAMPTZ '1900-01-01 00:00:00+00', TIMESTAMPTZ '2023-01-01 00:00:00+00'),
    (2, TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2024-01-01 00:00:00+00'),
    (3, TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2200-01-01 00:00:00+00')) AS t (run, since, until)),
fact AS (
  SELECT run, s.*, row_number() OVER (PARTITION BY run, order_id, customer_id, product_id ORDER BY
      landed_at DESC, total_amount DESC NULLS LAST, source_file DESC, order_date DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM loads JOIN ({SILVER_ORDERS_WITH_YEAR}) s ON landed_at < until),
states AS (
  SELECT r.run, c.customer_id, c.state, row_number() OVER (PARTITION BY r.run, c.customer_id ORDER BY b.run DESC,
      updated_at DESC NULLS LAST, landed_at DESC, source_file DESC,
      email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, full_name DESC NULLS LAST) AS rn
  FROM loads r JOIN loads b ON b.run <= r.run JOIN ({SILVER_CUSTOMERS}) c ON c.landed_at >= b.since AND c.landed_at < b.until),
categories AS (
  SELECT run, product_id, category, row_number() OVER (PARTITION BY run, product_id ORDER BY updated_at DESC, landed_at DESC,
      source_file DESC, product_name DESC, brand DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM loads JOIN raw_products ON landed_at < until
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND updated_at IS NOT NULL)
SELECT f.run, f.year, s.state, c.category, count(*) AS order_lines, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN states s ON s.run = f.run AND s.customer_id = f.customer_id AND s.rn = 1
LEFT JOIN categories c ON c.run = f.run AND c.product_id = f.product_id AND c.rn = 1
WHERE f.rn = 1 GROUP BY 1, 2, 3, 4
"""

STAR_REVENUE_BY_YEAR_DOMAIN_BRAND = f"""
SELECT year, domains, brand, count(*) AS order_lines, sum(total_amount) AS revenue
FROM ({_STAR}) WHERE year IS NOT NULL AND DimCustomerKey IS NOT NULL AND DimProductKey IS NOT NULL GROUP BY 1, 2, 3
"""

REVENUE_BY_REGION = f"""
SELECT r.region_id, r.region, s.year, count(*) AS order_lines, sum(s.total_amount) AS revenue
FROM ({_STAR}) s LEFT JOIN ({REGION_STATE_MAP}) r ON s.state = r.state
WHERE s.year IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_ORDER_SUMMARY = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS order_lines, sum(total_amount) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM ({FACT_ORDERS_LOAD}) WHERE customer_id IS NOT NULL GROUP BY 1
"""

# Sums are rounded before ranking, as their last digits depend on the order of addition.
TOP_CUSTOMERS_PER_YEAR = f"""
WITH t AS (SELECT year, customer_id, sum(total_amount) AS revenue, count(DISTINCT order_id) AS orders
           FROM ({FACT_ORDERS_LOAD}) WHERE year IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY round(revenue, 4) DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM t QUALIFY rank <= 10
"""

TOP_PRODUCTS_PER_YEAR = f"""
WITH t AS (SELECT year, product_id, sum(total_amount) AS revenue, count(*) AS order_lines
           FROM ({FACT_ORDERS_LOAD}) WHERE year IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY round(revenue, 4) DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, revenue, order_lines
FROM t QUALIFY rank <= 10
"""

CUSTOMER_RETENTION_COHORTS = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m
           FROM ({SILVER_ORDERS}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(f.c, '%Y-%m') AS cohort, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS months_since,
       count(*) AS customers, s.size AS cohort_size, count(*) / s.size AS retention
FROM a JOIN f USING (customer_id) JOIN s ON f.c = s.c GROUP BY 1, 2, 4
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM raw_orders WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n na ON product_a = na.product_id JOIN n nb ON product_b = nb.product_id
"""

PRODUCT_PRICE_CHANGES = f"""
SELECT product_id, valid_from, old_price, price AS new_price
FROM (SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n
      FROM ({DIM_PRODUCTS_SCD2}) WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
WHERE n > 1 AND price IS DISTINCT FROM old_price
"""

DIM_PRODUCTS_CURRENT = f"""
SELECT product_id, product_name, brand, category, price, discounted_price, valid_from
FROM ({DIM_PRODUCTS_SCD2}) WHERE is_current
"""

DIM_PRODUCTS_AS_OF = f"""
SELECT * FROM ({DIM_PRODUCTS_SCD2})
WHERE valid_from <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2023-01-01 00:00:00+00')
"""

CUSTOMERS_IN_DOMAIN = f"SELECT * FROM ({SILVER_CUSTOMERS}) WHERE domains = 'gmail.com'"

CUSTOMERS_NEW_IN_BATCH = f"""
SELECT customer_id, email, city, state, domains, full_name FROM ({_BATCH2})
WHERE customer_id NOT IN (SELECT customer_id FROM ({_BATCH1}))
"""

CUSTOMERS_KNOWN_IN_BATCH = f"""
SELECT b.customer_id, b.email, b.city, b.state, b.domains, b.full_name, d.DimCustomerKey
FROM ({_BATCH2}) b JOIN ({DIM_CUSTOMERS_INITIAL_LOAD}) d USING (customer_id)
"""

MAX_CUSTOMER_KEY = f"SELECT coalesce(max(DimCustomerKey), 0) AS max_key FROM ({DIM_CUSTOMERS_INITIAL_LOAD})"

UPSERT_CUSTOMERS_BY_KEY = f"""
SELECT * FROM ({_BATCH2})
UNION ALL
SELECT * FROM ({_BATCH1}) WHERE customer_id NOT IN (SELECT customer_id FROM ({_BATCH2}))
"""

DIM_CUSTOMERS_FULL_REFRESH = f"""
SELECT customer_id, email, city, state, domains, full_name,
       CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS DimCustomerKey,
       TIMESTAMP '2025-01-01 00:00:00' AS update_date
FROM ({CUSTOMER_LATEST_RECORD})
"""

PRODUCT_LATEST_RECORD = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
      product_name DESC NULLS LAST, brand DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM ({SILVER_PRODUCTS}) WHERE product_id IS NOT NULL)
WHERE rn = 1
"""
