"""Independent SQL statements of the customer and privacy queries (DuckDB dialect)."""

from goldleaf.functions.privacy import PII_PATTERNS
from goldleaf.plans.experiments_sql import DAILY_EXPERIMENT_METRICS_SQL, EXPERIMENTS_SILVER_LATEST_SQL
from goldleaf.plans.orders_sql import ORDERS_SILVER_CTE, ORDERS_SILVER_LATEST_SQL
from goldleaf.plans.sales_sql import DAILY_REVENUE_SQL


def _latest_profile(tie: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT upper(trim(customer_id)) AS customer_id, customer_name, customer_email, customer_phone, region,
    signup_date, updated_at,
    row_number() OVER (PARTITION BY upper(trim(customer_id)) ORDER BY updated_at DESC, {tie}) AS rn
  FROM customer_profiles) WHERE rn = 1"""


CURRENT_PROFILES = _latest_profile(
    "customer_name DESC NULLS LAST, customer_email DESC NULLS LAST, customer_phone DESC NULLS LAST, region DESC NULLS LAST")

CUSTOMER_PROFILES_CURRENT_SQL = CURRENT_PROFILES

ORDERS_WITH_CUSTOMERS_SQL = "WITH " + ORDERS_SILVER_CTE + f""", lk AS ({_latest_profile("customer_name DESC NULLS LAST, region DESC NULLS LAST")})
SELECT s.order_id, s.order_date, s.customer_id, s.product, s.quantity, s.unit_price, s.currency, lk.customer_name, lk.region
FROM silver s LEFT JOIN lk ON s.customer_id = lk.customer_id"""

REVENUE_BY_REGION_SQL = "WITH " + ORDERS_SILVER_CTE + f""", lk AS ({_latest_profile("region DESC NULLS LAST")})
SELECT lk.region, count(*) AS order_count, CAST(sum(s.quantity * s.unit_price) AS DECIMAL(31,2)) AS revenue,
  count(DISTINCT s.customer_id) AS customers
FROM silver s LEFT JOIN lk ON s.customer_id = lk.customer_id GROUP BY lk.region ORDER BY revenue DESC"""

TOP_CUSTOMERS_BY_REGION_SQL = "WITH " + ORDERS_SILVER_CTE + f""", lk AS ({_latest_profile("customer_name DESC NULLS LAST, region DESC NULLS LAST")}),
pc AS (SELECT lk.region, s.customer_id, sum(s.quantity * s.unit_price) AS rev, count(*) AS orders
  FROM silver s LEFT JOIN lk ON s.customer_id = lk.customer_id WHERE s.customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY rev DESC, customer_id ASC) AS rk FROM pc)
SELECT region, CAST(rk AS INTEGER) AS rank, customer_id, CAST(rev AS DECIMAL(31,2)) AS revenue, orders FROM r WHERE rk <= 3"""

PSEUDONYMIZE_CUSTOMERS_SQL = f"""SELECT sha256(customer_id) AS customer_id_sha256, sha256(customer_email) AS email_hash,
  sha256(customer_phone) AS phone_hash, region, signup_date FROM ({CURRENT_PROFILES})"""

MASK_CONTACTS_SQL = f"""WITH c AS (SELECT customer_id, trim(customer_email) AS e, trim(customer_phone) AS p,
  string_split(trim(customer_phone), ' ') AS g FROM ({CURRENT_PROFILES}))
SELECT customer_id,
  CASE WHEN e IS NULL THEN NULL
       WHEN length(e) - length(replace(e, '@', '')) = 1
         THEN substr(split_part(e, '@', 1), 1, 1) || '***@' || split_part(e, '@', 2)
       ELSE '***' END AS email_masked,
  CASE WHEN p IS NULL THEN NULL
       WHEN len(g) >= 2 THEN g[1] || repeat(' ***', len(g) - 2) || ' ' || g[len(g)]
       ELSE '***' || right(p, 3) END AS phone_masked
FROM c"""

MINIMIZE_CUSTOMERS_SQL = f"""SELECT region, CAST(year(signup_date) AS INTEGER) AS signup_year, count(*) AS customers,
  count(customer_email) AS with_email, count(customer_phone) AS with_phone
FROM ({CURRENT_PROFILES}) GROUP BY 1, 2"""

PROFILE_RETENTION_SQL = """SELECT * FROM customer_profiles WHERE updated_at >= TIMESTAMP '2024-06-30 00:00:00'"""

BRONZE_RETENTION_SQL = """SELECT *, CAST(landed_at AS DATE) AS ingestion_date FROM order_drops
WHERE CAST(landed_at AS DATE) >= DATE '2025-04-01'"""

_SUBJECTS = """subj AS (
  SELECT r.request_id,
    coalesce(CASE WHEN upper(trim(r.customer_id)) <> '' THEN upper(trim(r.customer_id)) END, h.cid) AS customer_id
  FROM erasure_requests r LEFT JOIN (
    SELECT DISTINCT upper(trim(customer_id)) AS cid, sha256(upper(trim(customer_id))) AS h FROM customer_profiles) h
  ON lower(trim(r.customer_id_sha256)) = h.h
), tabs AS (SELECT * FROM (VALUES ('customer_profiles'), ('bronze_orders'), ('silver_orders')) t(table_name)
), cnt AS (
  SELECT upper(trim(customer_id)) AS customer_id, 'customer_profiles' AS table_name, count(*) AS n FROM customer_profiles GROUP BY 1
  UNION ALL SELECT upper(trim(customer_id)), 'bronze_orders', count(*) FROM order_drops GROUP BY 1
  UNION ALL SELECT customer_id, 'silver_orders', count(*) FROM silver GROUP BY 1
)"""

LOCATE_SUBJECTS_SQL = "WITH " + ORDERS_SILVER_CTE + ", " + _SUBJECTS + """
SELECT s.request_id, s.customer_id, t.table_name,
  CASE WHEN s.customer_id IS NULL THEN 0 ELSE coalesce(c.n, 0) END AS rows
FROM subj s CROSS JOIN tabs t LEFT JOIN cnt c ON c.customer_id = s.customer_id AND c.table_name = t.table_name"""

ERASE_SUBJECTS_SQL = "WITH " + ORDERS_SILVER_CTE + ", " + _SUBJECTS + """
SELECT s.customer_id, t.table_name, coalesce(c.n, 0) AS rows_deleted
FROM (SELECT DISTINCT customer_id FROM subj WHERE customer_id IS NOT NULL) s CROSS JOIN tabs t
LEFT JOIN cnt c ON c.customer_id = s.customer_id AND c.table_name = t.table_name"""

REVENUE_AFTER_ERASURE_SQL = "WITH " + ORDERS_SILVER_CTE + ", " + _SUBJECTS + """
SELECT strftime(order_date, '%Y-%m-%d') AS order_date, CAST(sum(quantity * unit_price) AS DOUBLE) AS daily_revenue
FROM silver WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM subj WHERE customer_id IS NOT NULL)
GROUP BY order_date"""

SCAN_PII_SQL = "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, '{kind}' AS pii_kind, count({col}) AS rows_scanned, "
    f"count(*) FILTER (WHERE regexp_matches({col}, '{pat}', 'i')) AS rows_matched FROM access_log"
    for col in ("query", "business_justification") for kind, pat in PII_PATTERNS.items())

CUSTOMERS_PRODUCT_REFRESH_SQL = "WITH " + ORDERS_SILVER_CTE + f"""
SELECT sha256(c.customer_id) AS customer_id_hash, sha256(c.customer_email) AS email_hash, region,
  count(order_id) AS total_orders, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(31,2)) AS total_revenue
FROM ({CURRENT_PROFILES}) c LEFT JOIN silver s ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_email, region"""

# Every stored layer: product, layer, its rows, and its text columns.
_LAYERS = [
    ("sales-orders-daily", "bronze", "SELECT * FROM order_drops",
     "order_id, order_date, customer_id, product, quantity, unit_price, currency"),
    ("sales-orders-daily", "silver", ORDERS_SILVER_LATEST_SQL, "order_id, customer_id, product, currency"),
    ("sales-orders-daily", "gold", DAILY_REVENUE_SQL, "order_date"),
    ("research-experiments-daily", "bronze", "SELECT * FROM experiment_drops",
     "experiment_id, experiment_date, trial_count, success, duration_minutes, researcher_id, notes"),
    ("research-experiments-daily", "silver", EXPERIMENTS_SILVER_LATEST_SQL, "experiment_id, researcher_id"),
    ("research-experiments-daily", "gold", DAILY_EXPERIMENT_METRICS_SQL, "experiment_date"),
    ("customer-profiles", "bronze", "SELECT * FROM customer_profiles",
     "customer_id, customer_name, customer_email, customer_phone, region"),
    ("customer-profiles", "silver", CUSTOMER_PROFILES_CURRENT_SQL,
     "customer_id, customer_name, customer_email, customer_phone, region"),
    ("customer-profiles", "gold", CUSTOMERS_PRODUCT_REFRESH_SQL, "customer_id_hash, email_hash, region"),
]

PII_LAYER_AUDIT_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{product}' AS product, '{layer}' AS layer, column_name, value FROM (SELECT {columns} FROM ({rows})) "
    f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))" for product, layer, rows, columns in _LAYERS
) + "), k AS (" + " UNION ALL ".join(
    f"SELECT product, layer, column_name, '{kind}' AS pii_kind, count(value) AS rows_scanned, "
    f"count(*) FILTER (WHERE regexp_matches(value, '{pattern}', 'i')) AS rows_matched FROM v GROUP BY ALL"
    for kind, pattern in PII_PATTERNS.items()
) + """)
SELECT k.*, coalesce(c.pii, false) AS declared, rows_matched > 0 AND (layer = 'gold' OR NOT coalesce(c.pii, false)) AS violation
FROM k LEFT JOIN product_catalog c ON c.product = k.product"""

CUSTOMER_HISTORY_SQL = """
WITH records AS (
  SELECT upper(trim(customer_id, ' ')) AS customer_id, updated_at, customer_name, customer_email, customer_phone, region
  FROM customer_profiles QUALIFY row_number() OVER (PARTITION BY upper(trim(customer_id, ' ')), updated_at
    ORDER BY customer_name DESC NULLS LAST, customer_email DESC NULLS LAST, customer_phone DESC NULLS LAST,
             region DESC NULLS LAST) = 1),
changes AS (
  SELECT *, row_number() OVER w = 1 OR (customer_name IS DISTINCT FROM lag(customer_name) OVER w)
      OR (customer_email IS DISTINCT FROM lag(customer_email) OVER w)
      OR (customer_phone IS DISTINCT FROM lag(customer_phone) OVER w) OR (region IS DISTINCT FROM lag(region) OVER w) AS is_new
  FROM records WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
versions AS (
  SELECT customer_id, row_number() OVER w AS version, customer_name, customer_email, customer_phone, region,
    updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
  FROM changes WHERE is_new WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
silver AS ({silver})
SELECT v.*, count(s.order_id) AS orders, coalesce(sum(s.quantity * s.unit_price), 0) AS revenue
FROM versions v LEFT JOIN silver s ON s.customer_id = v.customer_id
  AND (v.version = 1 OR s.order_date >= v.valid_from) AND (v.valid_to IS NULL OR s.order_date < v.valid_to)
GROUP BY ALL""".format(silver=ORDERS_SILVER_LATEST_SQL)
