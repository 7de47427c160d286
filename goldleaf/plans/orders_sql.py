"""Independent SQL statements of the order queries (DuckDB dialect), used to
test the Spark jobs.  They read the source tables as views named after them."""

# Silver orders: latest landed copy per trimmed key, validated after the choice.
ORDERS_SILVER_CTE = r"""
o_keyed AS (
  SELECT trim(order_id) AS k, * FROM order_drops WHERE trim(order_id) <> ''
), o_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file DESC NULLS LAST,
    order_date DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST,
    quantity DESC NULLS LAST, unit_price DESC NULLS LAST, currency DESC NULLS LAST) AS rn
  FROM o_keyed
), o_survivor AS (
  SELECT * FROM o_ranked WHERE rn = 1
), o_typed AS (
  SELECT k AS order_id,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(order_date AS DATE) END AS order_date,
    upper(trim(customer_id)) AS customer_id,
    trim(product) AS product,
    CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN try_cast(quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(unit_price, '\d+(\.\d{1,2})?') THEN try_cast(unit_price AS DECIMAL(10,2)) END AS unit_price,
    upper(trim(currency)) AS currency,
    landed_at,
    order_date AS raw_order_date, quantity AS raw_quantity, unit_price AS raw_unit_price, source_file
  FROM o_survivor
), silver AS (
  SELECT order_id, order_date, customer_id, product, quantity, unit_price, currency, landed_at
  FROM o_typed WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL
)"""

ORDERS_SILVER_LATEST_SQL = "WITH " + ORDERS_SILVER_CTE + " SELECT * FROM silver"

ORDERS_REJECTS_SQL = "WITH " + ORDERS_SILVER_CTE + r"""
SELECT order_id, raw_order_date AS order_date, raw_quantity AS quantity, raw_unit_price AS unit_price,
  source_file, list_sort(list_filter([
    CASE WHEN order_date IS NULL THEN 'bad_date' END,
    CASE WHEN NOT coalesce(quantity > 0, false) THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'bad_price' END], lambda x: x IS NOT NULL)) AS reasons
FROM o_typed WHERE order_date IS NULL OR NOT coalesce(quantity > 0, false) OR unit_price IS NULL
UNION ALL
SELECT NULL, order_date, quantity, unit_price, source_file, ['missing_key']
FROM order_drops WHERE order_id IS NULL OR trim(order_id) = ''
"""

ORDERS_AS_OF_SQL = ("WITH " + ORDERS_SILVER_CTE.replace(
    "FROM order_drops WHERE trim(order_id) <> ''",
    "FROM order_drops WHERE trim(order_id) <> '' AND landed_at <= TIMESTAMP '2025-04-01 00:00:00'")
    + " SELECT * FROM silver")
