"""DuckDB reference SQL for the final state of each upserted table."""

from cashtide.plans.files_sql import ACCEPTED_ROWS, MONTH_LABEL
from cashtide.plans.flows_sql import MONTHLY_TARGETS, monthly_targets_sql
from cashtide.plans.profiling_sql import AMOUNT_SUM

_HISTORY_AND_INBOX = f"(SELECT * FROM transactions UNION ALL BY NAME ({ACCEPTED_ROWS}))"

SERVING_TABLE = """
SELECT * EXCLUDE (in_flow_sum, out_flow_sum) FROM past_predictions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY run_month DESC, scored_at DESC) = 1
"""

MERGED_MONTHLY_TARGETS = f"""
SELECT * FROM ({MONTHLY_TARGETS}) JOIN (
    SELECT user_id, date_trunc('month', transaction_date)::DATE AS month_year,
           count(*) AS row_count, max(loaded_on) AS last_loaded_on
    FROM transactions GROUP BY ALL) USING (user_id, month_year)
"""

EXTENDED_HISTORY_TOTALS = f"""
SELECT {MONTH_LABEL}, count(*) AS row_count, count(file_name) AS added_rows,
       count(DISTINCT user_id) AS users, {AMOUNT_SUM}
FROM {_HISTORY_AND_INBOX} GROUP BY ALL
"""

REFRESHED_LOOKUP = f"""
SELECT user_id, count(*) AS active_months, avg(in_flow_sum) AS prev_monthly_in_flow_avg,
       avg(out_flow_sum) AS prev_monthly_out_flow_avg,
       CASE WHEN user_id NOT IN (SELECT user_id FROM ({MONTHLY_TARGETS})) THEN 'inserted'
            WHEN user_id IN (
                SELECT user_id FROM ({ACCEPTED_ROWS}) WHERE transaction_date IS NOT NULL)
            THEN 'updated' ELSE 'kept' END AS status
FROM ({monthly_targets_sql(_HISTORY_AND_INBOX)}) GROUP BY user_id
"""
