"""Independent SQL statements of the sales queries (DuckDB dialect)."""

from goldleaf.plans.orders_sql import ORDERS_SILVER_CTE, ORDERS_SILVER_LATEST_SQL

_W = "WITH " + ORDERS_SILVER_CTE

DAILY_REVENUE_SQL = _W + """
SELECT strftime(order_date, '%Y-%m-%d') AS order_date, CAST(sum(quantity * unit_price) AS DOUBLE) AS daily_revenue
FROM silver GROUP BY order_date"""

REVENUE_SUMMARY_SQL = _W + """
SELECT count(DISTINCT order_date) AS total_days,
  CAST(round(sum(quantity * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue,
  CAST(round(CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) / count(DISTINCT order_date), 2) AS DECIMAL(38,2)) AS avg_daily_revenue
FROM silver"""

PRODUCT_LEADERBOARD_SQL = _W + """
SELECT product, count(*) AS order_count, sum(quantity) AS total_quantity,
  CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue,
  avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price, max(unit_price) AS max_unit_price
FROM silver GROUP BY product ORDER BY total_revenue DESC, product ASC NULLS LAST"""

PRODUCT_ORDER_SHARES_SQL = _W + """
SELECT product, count(*) AS order_count,
  100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM silver WHERE product IS NOT NULL GROUP BY product"""

PRICE_HISTOGRAM_SQL = _W + """
, v AS (SELECT CAST(unit_price AS DOUBLE) AS x FROM silver WHERE unit_price IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT range AS bin FROM range(1, 11)),
c AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 10) AS lower, lo + b.bin * ((hi - lo) / 10) AS upper,
  coalesce(n, 0) AS count
FROM b CROSS JOIN r LEFT JOIN c ON b.bin = c.bin ORDER BY b.bin"""

SALES_SUMMARY_SQL = _W + """
, p AS (SELECT product, sum(quantity * unit_price) AS rev FROM silver WHERE product IS NOT NULL GROUP BY product)
SELECT count(*) AS total_orders, count(DISTINCT product) AS unique_products,
  CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue,
  avg(CAST(quantity * unit_price AS DOUBLE)) AS avg_order_value,
  sum(quantity) AS total_quantity, avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price,
  min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
  (SELECT product FROM p ORDER BY rev DESC, product ASC LIMIT 1) AS top_product
FROM silver"""

REVENUE_BY_CURRENCY_DAILY_SQL = _W + """
SELECT order_date, currency, CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS revenue, count(*) AS order_count
FROM silver GROUP BY order_date, currency"""

PERIOD_REVENUE_SQL = _W + """
, g AS (
  SELECT 'week' AS grain, CAST(date_trunc('week', order_date) AS DATE) AS period_start, quantity * unit_price AS rev FROM silver
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', order_date) AS DATE), quantity * unit_price FROM silver)
SELECT grain, period_start, CAST(sum(rev) AS DECIMAL(31,2)) AS revenue, count(*) AS order_count,
  CAST(sum(rev) AS DOUBLE) / count(*) AS avg_order_revenue
FROM g GROUP BY grain, period_start"""

TOP_PRODUCTS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product ASC) AS INTEGER) AS rank, product,
  CAST(rev AS DECIMAL(31,2)) AS revenue
FROM (SELECT product, sum(quantity * unit_price) AS rev FROM silver WHERE product IS NOT NULL GROUP BY product)
ORDER BY rank LIMIT 10"""

RECENT_ORDERS_PREVIEW_SQL = _W + """
SELECT * FROM silver ORDER BY order_date DESC, order_id ASC LIMIT 100"""

MISSING_ORDER_DATES_SQL = _W + """
SELECT CAST(d AS DATE) AS missing_date
FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT order_date FROM silver)"""

ORDERS_SAMPLE_SQL = _W + """
SELECT order_id, order_date, customer_id, product, quantity, unit_price, currency FROM silver
WHERE CAST(('0x' || substr(sha256(order_id), 1, 8)) AS UBIGINT) < CAST(0.1 * 4294967296 AS UBIGINT)"""

LATE_REVENUE_RESTATEMENT_SQL = r"""
WITH k AS (SELECT trim(order_id) AS k, * FROM order_drops WHERE trim(order_id) <> ''),
files AS (SELECT CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS fd, min(landed_at) AS t
          FROM order_drops GROUP BY 1),
typed AS (SELECT k, landed_at, source_file, order_date, customer_id, product, quantity, unit_price, currency,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(order_date AS DATE) END AS d,
    CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN try_cast(quantity AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(unit_price, '\d+(\.\d{1,2})?') THEN try_cast(unit_price AS DECIMAL(10,2)) END AS p
  FROM k),
days AS (SELECT DISTINCT d FROM typed WHERE d IS NOT NULL AND q > 0 AND p IS NOT NULL),
cut AS (SELECT days.d, (SELECT min(t) FROM files WHERE fd > days.d) AS cutoff FROM days),
snap AS (SELECT cut.d AS day, typed.*, row_number() OVER (PARTITION BY cut.d, typed.k ORDER BY typed.landed_at DESC,
    typed.source_file DESC NULLS LAST, typed.order_date DESC NULLS LAST, typed.customer_id DESC NULLS LAST,
    typed.product DESC NULLS LAST, typed.quantity DESC NULLS LAST, typed.unit_price DESC NULLS LAST,
    typed.currency DESC NULLS LAST) AS rn
  FROM cut JOIN typed ON cut.cutoff IS NULL OR typed.landed_at <= cut.cutoff),
first AS (SELECT day AS order_date, sum(q * p) AS rev FROM snap
          WHERE rn = 1 AND d = day AND q > 0 AND p IS NOT NULL GROUP BY 1),
fin AS (SELECT order_date, sum(quantity * unit_price) AS rev FROM (""" + ORDERS_SILVER_LATEST_SQL + """) GROUP BY 1)
SELECT coalesce(first.order_date, fin.order_date) AS order_date,
  CAST(coalesce(first.rev, 0) AS DECIMAL(31,2)) AS first_revenue, CAST(coalesce(fin.rev, 0) AS DECIMAL(31,2)) AS final_revenue,
  coalesce(first.rev, 0) <> coalesce(fin.rev, 0) AS restated
FROM first FULL OUTER JOIN fin ON first.order_date = fin.order_date"""

ORDERS_SOURCE_RECONCILIATION_SQL = _W + """
, src AS (SELECT CAST(order_id AS VARCHAR) AS order_id, order_date, quantity * unit_price_cents AS cents
    FROM source_orders WHERE quantity > 0),
a AS (SELECT order_date, count(*) AS n, sum(quantity * unit_price) AS revenue,
    count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM src)) AS alone FROM silver GROUP BY order_date),
b AS (SELECT order_date, count(*) AS n, CAST(sum(cents) AS DECIMAL(38,2)) / 100 AS revenue,
    count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM silver)) AS alone FROM src GROUP BY order_date)
SELECT order_date, coalesce(a.n, 0) AS silver_orders, coalesce(b.n, 0) AS source_orders,
  CAST(coalesce(a.revenue, 0) AS DECIMAL(31,2)) AS silver_revenue,
  CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS source_revenue,
  CAST(coalesce(a.revenue, 0) AS DECIMAL(31,2)) - CAST(coalesce(b.revenue, 0) AS DECIMAL(31,2)) AS difference,
  coalesce(b.alone, 0) AS missing_orders, coalesce(a.alone, 0) AS unknown_orders
FROM a FULL JOIN b USING (order_date)"""
