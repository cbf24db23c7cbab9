"""DuckDB reference SQL for the exact monthly flow queries."""

from cashtide.plans.flows_sql import MONTHLY_TARGETS, NUMBERED_MONTHS
from cashtide.plans.profiling_sql import QUARTILES
from cashtide.plans.selection_sql import pearson_sql


def sample_user_ids_sql(relation: str, size: int) -> str:
    """Build SQL that samples up to ``size`` user IDs from ``relation`` with seed 42."""
    return f"""
    SELECT DISTINCT user_id FROM {relation} WHERE user_id IS NOT NULL
    ORDER BY md5('42:' || user_id), user_id LIMIT {size}
    """


MONTHLY_FLOW_TREND = f"""
UNPIVOT (
    SELECT strftime(month_year, '%Y-%m') AS month_year, avg(in_flow_sum) AS in_flow_sum_mean,
           avg(out_flow_sum) AS out_flow_sum_mean
    FROM ({MONTHLY_TARGETS}) GROUP BY 1)
ON in_flow_sum_mean, out_flow_sum_mean INTO NAME variable VALUE value
"""

CUSTOMER_SEGMENT_TREND = f"""
SELECT month_year, if(k = 1, 'new', 'returning') AS segment, count(*) AS users,
       avg(in_flow_sum) AS in_flow_mean, avg(out_flow_sum) AS out_flow_mean,
       median(in_flow_sum::DOUBLE) AS in_flow_median,
       median(out_flow_sum::DOUBLE) AS out_flow_median
FROM ({NUMBERED_MONTHS}) GROUP BY ALL
"""

FLOW_AUTOCORRELATION = f"""
WITH months AS ({NUMBERED_MONTHS}),
lagged AS (
    SELECT m.user_id, m.k - e.k AS lag, {pearson_sql("m.in_flow_sum", "e.in_flow_sum")} AS inflow,
           {pearson_sql("m.out_flow_sum", "e.out_flow_sum")} AS outflow
    FROM months m JOIN months e ON e.user_id = m.user_id AND m.k - e.k BETWEEN 0 AND 2
    GROUP BY ALL)
SELECT user_id, max(inflow) FILTER (lag = 1) AS inflow_autocorr_lag1,
       max(inflow) FILTER (lag = 2) AS inflow_autocorr_lag2,
       max(outflow) FILTER (lag = 1) AS outflow_autocorr_lag1,
       max(outflow) FILTER (lag = 2) AS outflow_autocorr_lag2
FROM lagged GROUP BY ALL
"""

FLOW_VOLATILITY = f"""
SELECT user_id, count(*) AS active_months,
       stddev_pop(in_flow_sum) / nullif(avg(in_flow_sum), 0) AS inflow_rel_std,
       stddev_pop(out_flow_sum) / nullif(avg(out_flow_sum), 0) AS outflow_rel_std
FROM ({MONTHLY_TARGETS}) GROUP BY ALL
"""

SERIES_VALUES = f"""
UNPIVOT (SELECT * EXCLUDE (active_months)
         FROM ({FLOW_AUTOCORRELATION}) JOIN ({FLOW_VOLATILITY}) USING (user_id))
ON COLUMNS(* EXCLUDE (user_id)) INTO NAME series VALUE x
"""

SERIES_SUMMARY = f"""
SELECT series, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       {QUARTILES}, max(x) AS max_value
FROM (SELECT unnest(['inflow_autocorr_lag1', 'inflow_autocorr_lag2', 'outflow_autocorr_lag1',
                     'outflow_autocorr_lag2', 'inflow_rel_std', 'outflow_rel_std']) AS series)
LEFT JOIN ({SERIES_VALUES}) USING (series) GROUP BY ALL
"""

USER_FLOW_TRAJECTORIES = f"""
WITH months AS ({MONTHLY_TARGETS})
SELECT * REPLACE (strftime(month_year, '%Y%m') AS month_year) FROM months
WHERE user_id IN ({sample_user_ids_sql("months", 50)})
"""
