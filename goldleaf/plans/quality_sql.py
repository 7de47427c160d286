"""Independent SQL statements of the data-quality queries (DuckDB dialect)."""

from goldleaf.plans.experiments_sql import EXPERIMENTS_SILVER_CTE
from goldleaf.plans.orders_sql import ORDERS_AS_OF_SQL, ORDERS_SILVER_CTE

_ISO = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast({c} AS DATE) END"

ORDERS_QUALITY_GATE_SQL = "WITH " + ORDERS_SILVER_CTE + f""",
rws AS (
  SELECT k AS order_id, order_date, quantity, unit_price FROM o_survivor
  UNION ALL SELECT NULL, order_date, quantity, unit_price FROM order_drops WHERE order_id IS NULL OR trim(order_id) = ''
), t AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE order_id IS NULL) AS no_key,
    count(*) FILTER (WHERE {_ISO.format(c="order_date")} IS NULL) AS no_date,
    count(*) FILTER (WHERE try_cast(quantity AS DOUBLE) <= 0) AS bad_q,
    count(*) FILTER (WHERE try_cast(unit_price AS DOUBLE) < 0 OR isnan(try_cast(unit_price AS DOUBLE))) AS bad_p
  FROM rws
), r AS (
  SELECT 'not_null_order_id' AS rule, n AS rows_checked, no_key AS rows_failed FROM t
  UNION ALL SELECT 'not_null_order_date', n, no_date FROM t
  UNION ALL SELECT 'quantity_positive', n, bad_q FROM t
  UNION ALL SELECT 'price_non_negative', n, bad_p FROM t
  UNION ALL SELECT 'unique_order_id', n, (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM rws WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) FROM t
  UNION ALL SELECT 'min_rows', 1, CASE WHEN n >= 1 THEN 0 ELSE 1 END FROM t
)
SELECT rule, rows_checked, rows_failed, rows_failed = 0 AS passed FROM r"""

DUPLICATE_ORDER_KEYS_SQL = """
SELECT trim(order_id) AS order_id, count(*) AS copies,
  count(DISTINCT struct_pack(a := order_date, b := customer_id, c := product, d := quantity, e := unit_price, f := currency)) AS versions,
  count(DISTINCT source_file) AS files
FROM order_drops WHERE trim(order_id) <> '' GROUP BY 1 HAVING count(*) > 1"""

EXPECTATION_REPORT_SQL = r"""
WITH k AS (SELECT source_file, trim(order_id) AS k, quantity, unit_price,
    count(*) OVER (PARTITION BY source_file, trim(order_id)) AS n FROM order_drops),
r AS (
  SELECT source_file, 'order_id_unique' AS expectation, count(*) AS rows_checked,
    count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS rows_failed FROM k GROUP BY 1
  UNION ALL
  SELECT source_file, 'quantity_positive', count(quantity),
    count(*) FILTER (WHERE quantity IS NOT NULL AND NOT coalesce(CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN try_cast(quantity AS INTEGER) END > 0, false))
  FROM order_drops GROUP BY 1
  UNION ALL
  SELECT source_file, 'price_non_negative', count(unit_price),
    count(*) FILTER (WHERE unit_price IS NOT NULL AND NOT coalesce(CASE WHEN regexp_full_match(unit_price, '[+-]?\d+(\.\d+)?') THEN try_cast(unit_price AS DOUBLE) END >= 0, false))
  FROM order_drops GROUP BY 1)
SELECT source_file, expectation, rows_checked, rows_failed,
  CASE WHEN rows_checked > 0 THEN CAST(rows_checked - rows_failed AS DOUBLE) / rows_checked END AS pass_rate,
  CASE WHEN rows_checked > 0 THEN CAST(rows_checked - rows_failed AS DOUBLE) / rows_checked >= 0.999 END AS met
FROM r"""

DROP_FILE_STATS_SQL = f"""
SELECT source_file, landed_at, count(*) AS rows,
  count(*) FILTER (WHERE order_id IS NULL OR trim(order_id) = '') AS missing_keys,
  count(DISTINCT trim(order_id)) FILTER (WHERE trim(order_id) <> '') AS distinct_keys,
  count(*) - count(DISTINCT struct_pack(a := order_id, b := order_date, c := customer_id, d := product, e := quantity, f := unit_price, g := currency)) AS repeated_rows,
  count(*) FILTER (WHERE {_ISO.format(c="order_date")} IS NULL) AS bad_dates,
  count(*) FILTER (WHERE {_ISO.format(c="order_date")} < CAST(landed_at AS DATE) - 1) AS late_rows
FROM order_drops GROUP BY source_file, landed_at"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"min({c}) AS min_value, max({c}) AS max_value FROM order_drops GROUP BY source_file"
    for c in ["order_id", "order_date", "customer_id", "product", "quantity", "unit_price", "currency"])

ORDERS_COMPLETENESS_SQL = "WITH " + ORDERS_SILVER_CTE + f""",
ek AS (SELECT trim(order_id) AS order_id, landed_at, {_ISO.format(c="order_date")} AS d FROM order_drops WHERE trim(order_id) <> ''),
ex AS (SELECT order_id, d AS order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, d DESC) AS rn FROM ek WHERE d IS NOT NULL) WHERE rn = 1),
e AS (SELECT ex.order_date, count(*) AS expected, count(s.order_id) AS present
  FROM ex LEFT JOIN (SELECT order_id FROM silver) s ON ex.order_id = s.order_id GROUP BY 1),
f AS (SELECT order_date, count(*) AS silver_rows,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND product IS NOT NULL AND currency IS NOT NULL) AS filled FROM silver GROUP BY 1)
SELECT e.order_date, expected, present, CAST(present AS DOUBLE) / expected AS key_completeness,
  coalesce(filled, 0) AS filled, CAST(filled AS DOUBLE) / silver_rows AS field_completeness,
  coalesce(CAST(present AS DOUBLE) / expected >= 0.99 AND CAST(filled AS DOUBLE) / silver_rows >= 0.99, false) AS meets_floor
FROM e LEFT JOIN f ON e.order_date = f.order_date"""

COMPARE_SILVER_VERSIONS_SQL = "WITH " + ORDERS_SILVER_CTE + f""",
old AS ({ORDERS_AS_OF_SQL}),
j AS (SELECT coalesce(o.order_id, n.order_id) AS order_id, o.order_id IS NOT NULL AS in_old, n.order_id IS NOT NULL AS in_new,
  list_filter([
    CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
    CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
    CASE WHEN o.product IS DISTINCT FROM n.product THEN 'product' END,
    CASE WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'quantity' END,
    CASE WHEN o.unit_price IS DISTINCT FROM n.unit_price THEN 'unit_price' END,
    CASE WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency' END], lambda x: x IS NOT NULL) AS diff
  FROM old o FULL OUTER JOIN silver n ON o.order_id = n.order_id)
SELECT order_id,
  CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_old AND in_new THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diff) > 0"""

EXPERIMENTS_GOLD_VIOLATIONS_SQL = "WITH " + EXPERIMENTS_SILVER_CTE + r""",
v AS (
  SELECT experiment_date, 'experiment_date' AS field, 'required' AS keyword FROM egold WHERE experiment_date IS NULL
  UNION ALL SELECT experiment_date, 'total_trials', 'required' FROM egold WHERE total_trials IS NULL
  UNION ALL SELECT experiment_date, 'successful_trials', 'required' FROM egold WHERE successful_trials IS NULL
  UNION ALL SELECT experiment_date, 'success_rate', 'required' FROM egold WHERE success_rate IS NULL
  UNION ALL SELECT experiment_date, 'avg_duration_minutes', 'required' FROM egold WHERE avg_duration_minutes IS NULL
  UNION ALL SELECT experiment_date, 'experiment_date', 'pattern' FROM egold WHERE NOT regexp_full_match(experiment_date, '\d{4}-\d{2}-\d{2}')
  UNION ALL SELECT experiment_date, 'experiment_date', 'format' FROM egold WHERE try_cast(experiment_date AS DATE) IS NULL
  UNION ALL SELECT experiment_date, 'total_trials', 'minimum' FROM egold WHERE total_trials < 1
  UNION ALL SELECT experiment_date, 'successful_trials', 'minimum' FROM egold WHERE successful_trials < 0
  UNION ALL SELECT experiment_date, 'success_rate', 'minimum' FROM egold WHERE success_rate < 0
  UNION ALL SELECT experiment_date, 'success_rate', 'maximum' FROM egold WHERE success_rate > 1
  UNION ALL SELECT experiment_date, 'avg_duration_minutes', 'minimum' FROM egold WHERE avg_duration_minutes < 0
  UNION ALL SELECT experiment_date, 'successful_trials', 'cross' FROM egold WHERE successful_trials > total_trials)
SELECT * FROM v"""

_IPV4 = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}"

ACCESS_EVENT_VIOLATIONS_SQL = f"""
WITH a AS (SELECT * FROM access_log),
v AS (
  SELECT access_id, 'ts' AS field, 'required' AS rule FROM a WHERE ts IS NULL
  UNION ALL SELECT access_id, 'user', 'required' FROM a WHERE "user" IS NULL
  UNION ALL SELECT access_id, 'data_product', 'required' FROM a WHERE data_product IS NULL
  UNION ALL SELECT access_id, 'action', 'required' FROM a WHERE action IS NULL
  UNION ALL SELECT access_id, 'outcome', 'required' FROM a WHERE outcome IS NULL
  UNION ALL SELECT access_id, 'ip_address', 'required' FROM a WHERE ip_address IS NULL
  UNION ALL SELECT access_id, 'query', 'required' FROM a WHERE query IS NULL
  UNION ALL SELECT access_id, 'user', 'pattern' FROM a WHERE NOT regexp_full_match("user", '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
  UNION ALL SELECT access_id, 'ip_address', 'format' FROM a WHERE NOT regexp_full_match(ip_address, '{_IPV4}')
  UNION ALL SELECT access_id, 'action', 'enum' FROM a WHERE action NOT IN ('SELECT', 'EXPORT', 'INSERT', 'UPDATE', 'DELETE')
  UNION ALL SELECT access_id, 'outcome', 'enum' FROM a WHERE outcome NOT IN ('ok', 'failed', 'denied')
  UNION ALL SELECT access_id, 'rows_accessed', 'minimum' FROM a WHERE rows_accessed < 0
  UNION ALL SELECT access_id, 'pii_fields_accessed', 'items' FROM a
    WHERE len(list_filter(pii_fields_accessed, lambda x: x IS NULL OR x = '')) > 0
  UNION ALL SELECT access_id, 'business_justification', 'dependent' FROM a
    WHERE len(pii_fields_accessed) > 0 AND (business_justification IS NULL OR trim(business_justification) = ''))
SELECT DISTINCT access_id, field, rule FROM v"""


EXPERIMENT_FILE_STATS_SQL = f"""
SELECT source_file, landed_at, count(*) AS rows,
  count(*) FILTER (WHERE experiment_id IS NULL OR trim(experiment_id) = '') AS missing_keys,
  count(DISTINCT upper(trim(experiment_id))) FILTER (WHERE trim(experiment_id) <> '') AS distinct_keys,
  count(*) - count(DISTINCT struct_pack(a := experiment_id, b := experiment_date, c := trial_count, d := success,
    e := duration_minutes, f := researcher_id, g := notes)) AS repeated_rows,
  count(*) FILTER (WHERE {_ISO.format(c="experiment_date")} IS NULL) AS bad_dates,
  count(*) FILTER (WHERE {_ISO.format(c="experiment_date")} < CAST(landed_at AS DATE) - 1) AS late_rows
FROM experiment_drops GROUP BY source_file, landed_at"""

DUPLICATE_EXPERIMENT_KEYS_SQL = """
SELECT upper(trim(experiment_id)) AS experiment_id, count(*) AS copies,
  count(DISTINCT struct_pack(a := experiment_date, b := trial_count, c := success, d := duration_minutes,
    e := researcher_id, f := notes)) AS versions,
  count(DISTINCT source_file) AS files,
  count(DISTINCT CASE WHEN lower(trim(success)) IN ('true','t','yes','y','1') THEN true
                      WHEN lower(trim(success)) IN ('false','f','no','n','0') THEN false END) > 1 AS flipped_success
FROM experiment_drops WHERE upper(trim(experiment_id)) <> '' GROUP BY 1 HAVING count(*) > 1"""

EXPERIMENTS_QUALITY_GATE_SQL = "WITH " + EXPERIMENTS_SILVER_CTE + f""",
rws AS (
  SELECT k AS experiment_id, experiment_date, trial_count, duration_minutes FROM e_ranked WHERE rn = 1
  UNION ALL SELECT NULL, experiment_date, trial_count, duration_minutes FROM experiment_drops
    WHERE experiment_id IS NULL OR trim(experiment_id) = ''
), t AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE experiment_id IS NULL) AS no_key,
    count(*) FILTER (WHERE {_ISO.format(c="experiment_date")} IS NULL) AS no_date,
    count(*) FILTER (WHERE try_cast(trial_count AS DOUBLE) <= 0) AS bad_t,
    count(*) FILTER (WHERE try_cast(duration_minutes AS DOUBLE) < 0 OR isnan(try_cast(duration_minutes AS DOUBLE))) AS bad_d
  FROM rws
), r AS (
  SELECT 'not_null_experiment_id' AS rule, n AS rows_checked, no_key AS rows_failed FROM t
  UNION ALL SELECT 'not_null_experiment_date', n, no_date FROM t
  UNION ALL SELECT 'trials_positive', n, bad_t FROM t
  UNION ALL SELECT 'duration_non_negative', n, bad_d FROM t
  UNION ALL SELECT 'unique_experiment_id', n, (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM rws WHERE experiment_id IS NOT NULL GROUP BY experiment_id HAVING count(*) > 1)) FROM t
  UNION ALL SELECT 'min_rows', 1, CASE WHEN n >= 1 THEN 0 ELSE 1 END FROM t
)
SELECT rule, rows_checked, rows_failed, rows_failed = 0 AS passed FROM r"""

ORDERS_CHANGED_SINCE_SQL = COMPARE_SILVER_VERSIONS_SQL.replace("2025-04-01", "2025-06-28")
