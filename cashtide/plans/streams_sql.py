"""DuckDB reference SQL for the final state of streaming tables with no batch equivalent."""

from cashtide.plans.evaluation_sql import accuracy_metrics_sql
from cashtide.plans.flows_sql import DIRECTIONS, FLOW_SUMS, MONTHLY_TARGETS

CUSTOMER_HISTORY = f"""
SELECT user_id, count(*) AS active_months, max(month_year) AS last_month,
       avg(in_flow_sum) AS all_in_flow_avg, avg(out_flow_sum) AS all_out_flow_avg,
       avg(in_flow_sum) FILTER (age <= 5) AS recent_in_flow_avg,
       avg(out_flow_sum) FILTER (age <= 5) AS recent_out_flow_avg
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month_year DESC) AS age
      FROM ({MONTHLY_TARGETS}))
GROUP BY ALL
"""

CLOSED_MONTHS = f"""
SELECT user_id, month_year, {FLOW_SUMS}, count(*) FILTER (on_time) AS on_time_rows,
       count(*) FILTER (NOT on_time) AS late_rows
FROM (
    SELECT user_id, date_trunc('month', transaction_date)::DATE AS month_year,
           loaded_on <= month_year + INTERVAL 1 MONTH + INTERVAL 4 DAYS AS on_time,
           if(on_time AND direction = 'In', amount_internal_currency, 0) AS in_flow,
           if(on_time AND direction = 'Out', amount_internal_currency, 0) AS out_flow
    FROM transactions LEFT JOIN ({DIRECTIONS}) ON transaction_type = type
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL)
GROUP BY ALL
"""

RUN_ACCURACY = f"""
SELECT * EXCLUDE (r2)
FROM ({accuracy_metrics_sql("(SELECT DISTINCT * FROM past_predictions)", "scored_at, flow, segment")})
"""
