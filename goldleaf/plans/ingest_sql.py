"""Independent SQL statements of layer counts and cross-domain gold (DuckDB dialect)."""

from goldleaf.plans.experiments_sql import DAILY_EXPERIMENT_METRICS_SQL, EXPERIMENTS_SILVER_CTE
from goldleaf.plans.orders_sql import ORDERS_SILVER_CTE
from goldleaf.plans.sales_sql import DAILY_REVENUE_SQL

LAYER_COUNTS_SQL = "WITH " + ORDERS_SILVER_CTE + ", " + EXPERIMENTS_SILVER_CTE + """
SELECT 'sales' AS domain, 'bronze' AS layer, (SELECT count(*) FROM order_drops) AS row_count
UNION ALL SELECT 'sales', 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'sales', 'gold', (SELECT count(DISTINCT order_date) FROM silver)
UNION ALL SELECT 'research_ops', 'bronze', (SELECT count(*) FROM experiment_drops)
UNION ALL SELECT 'research_ops', 'silver', (SELECT count(*) FROM esilver)
UNION ALL SELECT 'research_ops', 'gold', (SELECT count(*) FROM egold)"""

CROSS_DOMAIN_DAILY_SQL = f"""
SELECT coalesce(s.order_date, r.experiment_date) AS activity_date, daily_revenue, total_trials, success_rate,
  avg_duration_minutes
FROM ({DAILY_REVENUE_SQL}) s FULL JOIN ({DAILY_EXPERIMENT_METRICS_SQL}) r ON s.order_date = r.experiment_date"""
