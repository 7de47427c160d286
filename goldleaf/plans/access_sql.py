"""Independent SQL statements of the access-log and service-level queries (DuckDB dialect)."""

_EVENTS = "ev AS (SELECT * FROM access_log QUALIFY row_number() OVER (PARTITION BY access_id) = 1)"

ACCESS_REPORT_MONTHLY_SQL = f"""WITH {_EVENTS},
g AS (SELECT 'user' AS "by", "user" AS value, * EXCLUDE ("user") FROM ev
      UNION ALL BY NAME SELECT 'data_product' AS "by", data_product AS value, * EXCLUDE ("user") FROM ev)
SELECT "by", value, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS accesses,
  count(*) FILTER (WHERE len(pii_fields_accessed) > 0) AS pii_accesses,
  count(*) FILTER (WHERE outcome = 'failed') AS failed, count(*) FILTER (WHERE outcome = 'denied') AS denied,
  coalesce(sum(rows_accessed), 0) AS rows_accessed
FROM g GROUP BY 1, 2, 3"""

PII_ACCESS_ALERTS_SQL = f"""WITH {_EVENTS},
p AS (SELECT access_id, "user", ts, outcome, coalesce(rows_accessed, 0) AS r,
        timezone('Europe/Brussels', timezone('UTC', ts)) AS lt FROM ev WHERE len(pii_fields_accessed) > 0),
p2 AS (SELECT *, CAST(lt AS DATE) AS d FROM p),
first AS (SELECT access_id FROM (SELECT access_id, row_number() OVER (PARTITION BY "user" ORDER BY ts, access_id) AS rn FROM p2) WHERE rn = 1),
daily AS (SELECT "user", d, sum(r) AS total FROM p2 GROUP BY 1, 2),
vol AS (SELECT a."user", a.d FROM daily a
  WHERE (SELECT coalesce(sum(b.total), 0) FROM daily b WHERE b."user" = a."user" AND b.d >= a.d - 7 AND b.d < a.d) / 7.0 > 0
    AND a.total > 3 * (SELECT coalesce(sum(b.total), 0) FROM daily b WHERE b."user" = a."user" AND b.d >= a.d - 7 AND b.d < a.d) / 7.0)
SELECT access_id, "user", ts, 'off_hours' AS alert FROM p2
  WHERE isodow(lt) > 5 OR hour(lt) < 9 OR hour(lt) >= 17
UNION ALL SELECT access_id, "user", ts, 'first_time' FROM p2 WHERE access_id IN (SELECT access_id FROM first)
UNION ALL SELECT access_id, "user", ts, 'failed' FROM p2 WHERE outcome IN ('failed', 'denied')
UNION ALL SELECT p2.access_id, p2."user", p2.ts, 'volume' FROM p2 JOIN vol ON p2."user" = vol."user" AND p2.d = vol.d"""

STALE_GRANTS_SQL = """
WITH g AS (SELECT * FROM access_grants WHERE granted_at <= TIMESTAMP '2025-07-01'
           AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-07-01')),
u AS (SELECT "user", data_product, max(ts) AS last_used FROM access_log
      WHERE outcome = 'ok' AND ts <= TIMESTAMP '2025-07-01' GROUP BY 1, 2),
j AS (SELECT g.grant_id, g."user", g.data_product, g.kind, u.last_used, list_filter([
    CASE WHEN g.granted_at <= TIMESTAMP '2025-07-01' - INTERVAL 90 DAY
          AND (u.last_used IS NULL OR u.last_used < TIMESTAMP '2025-07-01' - INTERVAL 90 DAY) THEN 'unused_90d' END,
    CASE WHEN g.expiry < TIMESTAMP '2025-07-01' THEN 'expired' END,
    CASE WHEN g.kind = 'temporary' AND (g.expiry IS NULL OR g.expiry > g.granted_at + INTERVAL 30 DAY) THEN 'over_temporary_cap' END,
    CASE WHEN g.kind = 'emergency' AND (g.expiry IS NULL OR g.expiry > g.granted_at + INTERVAL 24 HOUR) THEN 'over_emergency_cap' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM g LEFT JOIN u ON g."user" = u."user" AND g.data_product = u.data_product)
SELECT * FROM j WHERE len(reasons) > 0"""

APPROX_HEAVY_USERS_SQL = f"""WITH {_EVENTS}, c AS (SELECT "user", count(*) AS events FROM ev GROUP BY 1)
SELECT "user", events, CAST(events AS DOUBLE) / (SELECT count(*) FROM ev) AS share FROM c
WHERE events >= 0.01 * (SELECT count(*) FROM ev)"""

WRITE_HISTORY_SQL = """
SELECT table_path, count(*) AS commits, max(version) AS last_version,
  arg_max(committed_at, version) AS last_commit_at, arg_max(operation, version) AS last_operation,
  sum(rows_written) FILTER (WHERE operation <> 'DELETE') AS rows_written,
  sum(bytes_written) FILTER (WHERE operation <> 'DELETE') AS bytes_written,
  count(*) FILTER (WHERE rows_written IS NULL) AS missing_metrics
FROM write_log GROUP BY 1"""

CHECK_PASS_RATES_SQL = """
SELECT product_id, rule, CAST(date_trunc('month', checked_at) AS DATE) AS month, count(*) AS checks,
  count(*) FILTER (WHERE rows_failed > 0) AS failed_checks, sum(rows_checked) AS rows_checked, sum(rows_failed) AS rows_failed,
  CAST(count(*) - count(*) FILTER (WHERE rows_failed > 0) AS DOUBLE) / count(*) AS check_pass_rate,
  CASE WHEN sum(rows_checked) <> 0 THEN CAST(sum(rows_checked) - sum(rows_failed) AS DOUBLE) / sum(rows_checked) END AS row_pass_rate
FROM check_results GROUP BY 1, 2, 3"""

AVAILABILITY_CTE = f"""{_EVENTS},
w AS (SELECT w.*, c.product AS w_product FROM maintenance_windows w LEFT JOIN product_catalog c ON w.product_id = c.product_id
      WHERE w.kind IN ('platform_outage', 'force_majeure')
         OR (w.kind = 'planned' AND w.announced_at <= w.starts_at - INTERVAL 7 DAY)),
x AS (SELECT ev.*, EXISTS (SELECT 1 FROM w WHERE ev.ts >= w.starts_at AND ev.ts < w.ends_at
        AND (w.product_id IS NULL OR w.w_product = ev.data_product)) AS is_excluded FROM ev),
am AS (SELECT data_product, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS events,
    count(*) FILTER (WHERE is_excluded) AS excluded, count(*) FILTER (WHERE NOT is_excluded) AS counted,
    count(*) FILTER (WHERE NOT is_excluded AND outcome = 'failed') AS failed
  FROM x GROUP BY 1, 2),
av AS (SELECT am.*, CASE WHEN counted > 0 THEN CAST(counted - failed AS DOUBLE) / counted END AS availability,
    c.availability_target AS target
  FROM am LEFT JOIN product_catalog c ON am.data_product = c.product)"""

AVAILABILITY_MONTHLY_SQL = f"WITH {AVAILABILITY_CTE} SELECT *, availability >= target AS met FROM av"

AVAILABILITY_BREACHES_SQL = f"""WITH {AVAILABILITY_CTE}
SELECT data_product, month, availability, target,
  CASE WHEN counted > 0 AND availability = 0 THEN 'P0' WHEN availability < 0.95 THEN 'P1' ELSE 'P2' END AS severity
FROM av WHERE availability IS NOT NULL AND target IS NOT NULL AND availability < target"""

_DUE = ("CAST(timezone('UTC', timezone({zone}, CAST({day} AS TIMESTAMP) + CAST({hhmm} || ':00' AS INTERVAL))) "
        "AS TIMESTAMP)")

FRESHNESS_STATUS_SQL = f"""
WITH p AS (SELECT product_id, product, due_local_time, zone, split_part(freshness, ' ', 1) AS kind,
    CASE WHEN split_part(freshness, ' ', 1) = 'weekly' THEN split_part(freshness, ' ', 2) END AS weekday
  FROM product_catalog WHERE split_part(freshness, ' ', 1) IN ('daily', 'weekly') AND due_local_time IS NOT NULL),
d AS (SELECT p.*, {_DUE.format(zone="zone", day="CAST(g AS DATE)", hhmm="due_local_time")} AS due
  FROM p, generate_series(TIMESTAMP '2025-06-23', TIMESTAMP '2025-07-02', INTERVAL 1 DAY) t(g)
  WHERE kind = 'daily' OR dayname(g) = weekday),
ld AS (SELECT product_id, product, kind, max(due) AS last_due FROM d WHERE due <= TIMESTAMP '2025-07-01' GROUP BY 1, 2, 3),
c AS (SELECT product_id, committed_at FROM write_log WHERE layer = 'gold' AND operation <> 'DELETE'
      AND committed_at <= TIMESTAMP '2025-07-01'),
r AS (SELECT ld.*, (SELECT max(committed_at) FROM c WHERE c.product_id = ld.product_id) AS last_update,
    (SELECT min(committed_at) FROM c WHERE c.product_id = ld.product_id
       AND c.committed_at > ld.last_due - CASE WHEN kind = 'weekly' THEN INTERVAL 168 HOUR ELSE INTERVAL 24 HOUR END) AS refreshed_at
  FROM ld)
SELECT product, last_update, last_due, refreshed_at,
  coalesce(refreshed_at <= last_due + INTERVAL 1 HOUR, false) AS fresh,
  CASE WHEN coalesce(refreshed_at <= last_due + INTERVAL 1 HOUR, false) THEN 0.0
       ELSE epoch(coalesce(refreshed_at, TIMESTAMP '2025-07-01') - last_due) / 3600.0 END AS hours_late
FROM r"""

FRESHNESS_CTE = f"""
p AS (SELECT product_id, product, due_local_time, zone FROM product_catalog
      WHERE split_part(freshness, ' ', 1) = 'daily' AND due_local_time IS NOT NULL),
d AS (SELECT p.*, CAST(g AS DATE) AS due_date,
    {_DUE.format(zone="zone", day="CAST(g AS DATE)", hhmm="due_local_time")} AS due,
    {_DUE.format(zone="zone", day="CAST(g AS DATE) + 1", hhmm="due_local_time")} AS next_due
  FROM p, generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(g)),
c AS (SELECT product_id, committed_at FROM write_log WHERE layer = 'gold' AND operation <> 'DELETE'),
f AS (SELECT d.*, (SELECT min(committed_at) FROM c WHERE c.product_id = d.product_id
    AND c.committed_at > d.due - INTERVAL 24 HOUR AND c.committed_at < d.next_due) AS refreshed_at FROM d),
fb AS (SELECT product, due_date, due, refreshed_at, epoch(refreshed_at - due) / 3600.0 AS late_hours,
    CASE WHEN refreshed_at IS NULL THEN 'P0' WHEN epoch(refreshed_at - due) / 3600.0 > 3 THEN 'P1'
         WHEN epoch(refreshed_at - due) / 3600.0 > 1 THEN 'P2' END AS severity, product_id FROM f)"""

FRESHNESS_BREACHES_SQL = f"""WITH {FRESHNESS_CTE}
SELECT product, due_date, due, refreshed_at, late_hours, severity FROM fb WHERE severity IS NOT NULL"""

SLA_SCORECARD_SQL = f"""WITH {FRESHNESS_CTE}, {AVAILABILITY_CTE},
m AS (SELECT p.product_id, p.product, CAST(g AS DATE) AS month FROM p,
      generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) t(g)),
br AS (SELECT product, CAST(date_trunc('month', due_date) AS DATE) AS month, severity FROM fb WHERE severity IS NOT NULL),
ab AS (SELECT data_product AS product, month,
    CASE WHEN counted > 0 AND availability = 0 THEN 'P0' WHEN availability < 0.95 THEN 'P1' ELSE 'P2' END AS severity
  FROM av WHERE availability IS NOT NULL AND target IS NOT NULL AND availability < target),
ck AS (SELECT product_id, CAST(date_trunc('month', checked_at) AS DATE) AS month,
    100.0 * count(*) FILTER (WHERE rows_failed = 0) / count(*) AS checks_passed_pct FROM check_results GROUP BY 1, 2)
SELECT m.product, m.month,
  CAST(date_diff('day', greatest(m.month, DATE '2025-01-02'), last_day(m.month)) + 1 AS INTEGER) AS due_days,
  100.0 * ((date_diff('day', greatest(m.month, DATE '2025-01-02'), last_day(m.month)) + 1)
           - (SELECT count(*) FROM br WHERE br.product = m.product AND br.month = m.month))
        / (date_diff('day', greatest(m.month, DATE '2025-01-02'), last_day(m.month)) + 1) AS on_time_pct,
  (SELECT 100 * availability FROM av WHERE av.data_product = m.product AND av.month = m.month) AS uptime_pct,
  ck.checks_passed_pct,
  (SELECT count(*) FROM (SELECT * FROM br UNION ALL SELECT * FROM ab) i WHERE i.product = m.product AND i.month = m.month AND severity = 'P0') AS p0,
  (SELECT count(*) FROM (SELECT * FROM br UNION ALL SELECT * FROM ab) i WHERE i.product = m.product AND i.month = m.month AND severity = 'P1') AS p1,
  (SELECT count(*) FROM (SELECT * FROM br UNION ALL SELECT * FROM ab) i WHERE i.product = m.product AND i.month = m.month AND severity = 'P2') AS p2
FROM m LEFT JOIN ck ON ck.product_id = m.product_id AND ck.month = m.month"""

ACCESS_WITHOUT_GRANT_SQL = """
WITH e AS (SELECT DISTINCT ON (access_id) * FROM access_log WHERE outcome = 'ok'),
c AS (SELECT e.*, EXISTS (SELECT 1 FROM access_grants g WHERE g."user" = e."user" AND g.data_product = e.data_product
    AND g.granted_at <= e.ts AND (g.expiry IS NULL OR g.expiry >= e.ts) AND (g.revoked_at IS NULL OR g.revoked_at > e.ts)
    AND (g.scope = 'write' OR coalesce(e.action NOT IN ('INSERT', 'UPDATE', 'DELETE'), true))) AS covered FROM e)
SELECT "user", data_product, count(*) AS accesses, count(*) FILTER (WHERE NOT covered) AS uncovered,
  count(*) FILTER (WHERE NOT covered AND len(pii_fields_accessed) > 0) AS pii_uncovered,
  min(ts) FILTER (WHERE NOT covered) AS first_at, max(ts) FILTER (WHERE NOT covered) AS last_at
FROM c GROUP BY ALL HAVING count(*) FILTER (WHERE NOT covered) > 0"""

FRESHNESS_BREACHES_WEEKLY_SQL = f"""
WITH p AS (SELECT product_id, product, due_local_time, zone FROM product_catalog
      WHERE split_part(freshness, ' ', 1) = 'weekly' AND due_local_time IS NOT NULL),
d AS (SELECT p.*, CAST(g AS DATE) AS due_date,
    {_DUE.format(zone="zone", day="CAST(g AS DATE)", hhmm="due_local_time")} AS due,
    {_DUE.format(zone="zone", day="CAST(g AS DATE) + 7", hhmm="due_local_time")} AS next_due
  FROM p, generate_series(TIMESTAMP '2025-01-12', TIMESTAMP '2025-06-29', INTERVAL 7 DAY) t(g)),
f AS (SELECT d.*, (SELECT min(committed_at) FROM write_log c WHERE c.product_id = d.product_id AND layer = 'gold'
    AND operation <> 'DELETE' AND c.committed_at > d.due - INTERVAL 168 HOUR) AS refreshed_at FROM d),
l AS (SELECT *, CASE WHEN refreshed_at < next_due THEN epoch(refreshed_at - due) / 3600.0 END AS late_hours FROM f)
SELECT product, due_date, due, refreshed_at, late_hours,
  CASE WHEN late_hours IS NULL THEN 'P0' WHEN late_hours > 3 THEN 'P1' ELSE 'P2' END AS severity
FROM l WHERE late_hours IS NULL OR late_hours > 1"""

# Availability per week instead of month.
_WEEKLY = AVAILABILITY_CTE.replace("date_trunc('month', ts)", "date_trunc('week', ts)")

SLA_WEEKLY_REPORT_SQL = f"""WITH {_WEEKLY},
s AS (SELECT product_id, product, split_part(freshness, ' ', 1) AS kind FROM product_catalog
  WHERE split_part(freshness, ' ', 1) IN ('daily', 'weekly') AND due_local_time IS NOT NULL),
grid AS (SELECT s.*, CAST(g AS DATE) AS week_start, CASE WHEN kind = 'daily' THEN 7 ELSE 1 END AS due
  FROM s, generate_series(TIMESTAMP '2025-01-06', TIMESTAMP '2025-06-23', INTERVAL 7 DAY) t(g)),
late AS (SELECT product, CAST(date_trunc('week', due_date) AS DATE) AS week_start, severity
  FROM (SELECT product, due_date, severity FROM ({FRESHNESS_BREACHES_SQL})
        UNION ALL SELECT product, due_date, severity FROM ({FRESHNESS_BREACHES_WEEKLY_SQL}))),
inc AS (SELECT * FROM late UNION ALL SELECT data_product, month, CASE WHEN availability = 0 THEN 'P0'
    WHEN availability < 0.95 THEN 'P1' ELSE 'P2' END FROM av WHERE availability < target),
ck AS (SELECT product_id, CAST(date_trunc('week', checked_at) AS DATE) AS week_start,
  100.0 * count(*) FILTER (WHERE rows_failed = 0) / count(*) AS checks_passed_pct FROM check_results GROUP BY 1, 2)
SELECT grid.product, grid.week_start,
  100.0 * (due - (SELECT count(*) FROM late l WHERE l.product = grid.product AND l.week_start = grid.week_start)) / due
    AS on_time_pct,
  (SELECT 100 * availability FROM av WHERE av.data_product = grid.product AND av.month = grid.week_start) AS uptime_pct,
  checks_passed_pct,
  (SELECT count(*) FROM inc i WHERE i.product = grid.product AND i.week_start = grid.week_start AND severity = 'P0') AS p0,
  (SELECT count(*) FROM inc i WHERE i.product = grid.product AND i.week_start = grid.week_start AND severity = 'P1') AS p1,
  (SELECT count(*) FROM inc i WHERE i.product = grid.product AND i.week_start = grid.week_start AND severity = 'P2') AS p2
FROM grid LEFT JOIN ck ON ck.product_id = grid.product_id AND ck.week_start = grid.week_start"""

FRESHNESS_GAPS_SQL = """
WITH p AS (SELECT product_id, product, CASE WHEN freshness ILIKE 'real-time%' THEN 300
    WHEN freshness ILIKE 'near real-time%' OR freshness ILIKE 'hourly%' THEN 3600
    WHEN freshness ILIKE 'monthly%' THEN 31 * 86400 END AS allowed FROM product_catalog),
c AS (SELECT DISTINCT product_id, committed_at FROM write_log
  WHERE layer = 'gold' AND operation <> 'DELETE' AND committed_at <= TIMESTAMP '2025-07-01'),
g AS (SELECT product_id, committed_at AS gap_start,
  lead(committed_at) OVER (PARTITION BY product_id ORDER BY committed_at) AS gap_end FROM c),
j AS (SELECT product, allowed, gap_start, gap_end,
  epoch(coalesce(gap_end, TIMESTAMP '2025-07-01') - gap_start) - allowed AS late
  FROM p LEFT JOIN g ON p.product_id = g.product_id WHERE allowed IS NOT NULL)
SELECT product, gap_start, gap_end, CASE WHEN gap_start IS NOT NULL THEN late / 3600.0 END AS hours_late,
  CASE WHEN gap_start IS NULL THEN 'P0' WHEN late > least(10800, allowed / 2.0) THEN 'P1' ELSE 'P2' END AS severity
FROM j WHERE gap_start IS NULL OR late > 0"""
