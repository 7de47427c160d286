"""Independent SQL statements of the research queries (DuckDB dialect)."""

# Silver experiments: latest landed copy per standardized id, validated after the choice.
EXPERIMENTS_SILVER_CTE = r"""
e_keyed AS (
  SELECT upper(trim(experiment_id)) AS k, * FROM experiment_drops WHERE upper(trim(experiment_id)) <> ''
), e_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file DESC NULLS LAST,
    experiment_date DESC NULLS LAST, trial_count DESC NULLS LAST, success DESC NULLS LAST,
    duration_minutes DESC NULLS LAST, researcher_id DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM e_keyed
), e_typed AS (
  SELECT k AS experiment_id,
    CASE WHEN regexp_full_match(experiment_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(experiment_date AS DATE) END AS experiment_date,
    CASE WHEN regexp_full_match(trial_count, '[+-]?\d+') THEN try_cast(trial_count AS INTEGER) END AS trial_count,
    CASE WHEN lower(trim(success)) IN ('true','t','yes','y','1') THEN true
         WHEN lower(trim(success)) IN ('false','f','no','n','0') THEN false END AS success,
    CASE WHEN regexp_full_match(duration_minutes, '[+-]?\d+(\.\d+)?') THEN try_cast(duration_minutes AS DOUBLE) END AS duration_minutes,
    upper(trim(researcher_id)) AS researcher_id,
    landed_at,
    experiment_date AS raw_date, trial_count AS raw_trials, duration_minutes AS raw_duration, source_file
  FROM e_ranked WHERE rn = 1
), esilver AS (
  SELECT experiment_id, experiment_date, trial_count, success, duration_minutes, researcher_id, landed_at, raw_duration
  FROM e_typed WHERE experiment_date IS NOT NULL AND trial_count > 0 AND duration_minutes >= 0
), egold AS (
  SELECT strftime(experiment_date, '%Y-%m-%d') AS experiment_date,
    CAST(sum(trial_count) AS DOUBLE) AS total_trials,
    CAST(sum(CASE WHEN success THEN trial_count ELSE 0 END) AS DOUBLE) AS successful_trials,
    CAST(sum(CASE WHEN success THEN trial_count ELSE 0 END) AS DOUBLE) / sum(trial_count) AS success_rate,
    avg(duration_minutes) AS avg_duration_minutes
  FROM esilver GROUP BY experiment_date
)"""

_W = "WITH " + EXPERIMENTS_SILVER_CTE

EXPERIMENTS_SILVER_LATEST_SQL = _W + """
SELECT experiment_id, experiment_date, trial_count, success, duration_minutes, researcher_id, landed_at FROM esilver"""

EXPERIMENTS_REJECTS_SQL = _W + r"""
SELECT experiment_id, raw_date AS experiment_date, raw_trials AS trial_count, raw_duration AS duration_minutes,
  source_file, list_sort(list_filter([
    CASE WHEN experiment_date IS NULL THEN 'bad_date' END,
    CASE WHEN NOT coalesce(trial_count > 0, false) THEN 'bad_trials' END,
    CASE WHEN NOT coalesce(duration_minutes >= 0, false) THEN 'bad_duration' END], lambda x: x IS NOT NULL)) AS reasons
FROM e_typed WHERE experiment_date IS NULL OR NOT coalesce(trial_count > 0, false) OR NOT coalesce(duration_minutes >= 0, false)
UNION ALL
SELECT NULL, experiment_date, trial_count, duration_minutes, source_file, ['missing_key']
FROM experiment_drops WHERE experiment_id IS NULL OR trim(experiment_id) = ''
"""

DAILY_EXPERIMENT_METRICS_SQL = _W + " SELECT * FROM egold"

DAILY_EXPERIMENT_COUNTS_SQL = _W + """
, c AS (SELECT experiment_date, sum(trial_count) AS total_trials, count(*) AS experiment_count,
    sum(CAST(round(CAST(raw_duration AS DECIMAL(18,2)) * 100) AS HUGEINT)) AS cents FROM esilver GROUP BY experiment_date)
SELECT experiment_date, CAST(total_trials AS BIGINT) AS total_trials, experiment_count,
  CAST(CAST((cents * 10000 * 2 + experiment_count) // (2 * experiment_count) AS DECIMAL(38,0)) / 1000000 AS DECIMAL(14,6)) AS avg_duration_minutes
FROM c"""

RESEARCH_DAILY_REPORT_SQL = _W + """
, c AS (SELECT experiment_date, sum(trial_count) AS total_trials, count(*) AS experiment_count,
    sum(CAST(round(CAST(raw_duration AS DECIMAL(18,2)) * 100) AS HUGEINT)) AS cents FROM esilver GROUP BY experiment_date)
SELECT experiment_date, experiment_count, CAST(total_trials AS BIGINT) AS total_trials,
  CAST(CAST((cents * 2 + experiment_count) // (2 * experiment_count) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS avg_duration_minutes
FROM c ORDER BY experiment_date"""

EXPERIMENT_SUMMARY_SQL = _W + """
SELECT count(*) AS total_experiments, sum(trial_count) AS total_trials,
  coalesce(100.0 * count(*) FILTER (WHERE success) / nullif(count(*), 0), 0) AS success_pct,
  count(*) FILTER (WHERE success) AS successful, count(*) FILTER (WHERE NOT success) AS failed,
  avg(duration_minutes) AS avg_duration, min(duration_minutes) AS min_duration, max(duration_minutes) AS max_duration,
  avg(trial_count) AS avg_trials
FROM esilver"""

SUCCESS_SHARES_SQL = _W + """
SELECT success, count(*) AS experiment_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM esilver WHERE success IS NOT NULL GROUP BY success"""

DURATION_HISTOGRAM_SQL = _W + """
, v AS (SELECT duration_minutes AS x FROM esilver WHERE duration_minutes IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT range AS bin FROM range(1, 9)),
c AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 8)) AS BIGINT) + 1, 8) AS bin, count(*) AS n FROM v, r GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 8) AS lower, lo + b.bin * ((hi - lo) / 8) AS upper,
  coalesce(n, 0) AS count
FROM b CROSS JOIN r LEFT JOIN c ON b.bin = c.bin ORDER BY b.bin"""

FIRST_TRIAL_COUNT_SQL = r"""
WITH k AS (
  SELECT upper(trim(experiment_id)) AS experiment_id, landed_at, try_cast(trial_count AS INTEGER) AS tc
  FROM experiment_drops
  WHERE upper(trim(experiment_id)) <> '' AND regexp_full_match(trial_count, '[+-]?\d+')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY landed_at, tc) AS rn FROM k WHERE tc IS NOT NULL
)
SELECT experiment_id, tc AS trial_count FROM r WHERE rn = 1 ORDER BY trial_count DESC, experiment_id ASC"""

WEEKLY_SUCCESS_RATE_SQL = _W + """
SELECT CAST(isoyear(CAST(experiment_date AS DATE)) AS INTEGER) AS iso_year,
  CAST(week(CAST(experiment_date AS DATE)) AS INTEGER) AS iso_week,
  avg(success_rate) AS avg_weekly_success_rate, count(*) AS days
FROM egold GROUP BY 1, 2"""

RATE_EXPERIMENTS_SQL = _W + """
SELECT experiment_id, experiment_date, trial_count, success, duration_minutes, researcher_id,
  CASE WHEN success AND duration_minutes < 45 THEN 'Excellent' WHEN success THEN 'Good' ELSE 'Needs Improvement' END AS performance_rating
FROM esilver ORDER BY success DESC NULLS LAST, duration_minutes ASC, experiment_id ASC"""

RESEARCHER_LEADERBOARD_SQL = _W + """
SELECT researcher_id, count(*) AS experiments, sum(trial_count) AS total_trials,
  CAST(sum(CASE WHEN success THEN trial_count ELSE 0 END) AS DOUBLE) / sum(trial_count) AS success_rate,
  avg(duration_minutes) AS avg_duration_minutes
FROM esilver GROUP BY researcher_id ORDER BY total_trials DESC, researcher_id ASC NULLS LAST"""

RESEARCH_PRODUCT_SLICE_SQL = _W + """
SELECT experiment_date, total_trials, success_rate FROM egold
WHERE CAST(experiment_date AS DATE) >= DATE '2025-01-01' ORDER BY experiment_date DESC"""
