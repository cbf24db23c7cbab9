"""DuckDB reference SQL for the flow and history queries."""

DIRECTIONS = """
SELECT type, direction FROM transaction_types
QUALIFY line_no = max(line_no) OVER (PARTITION BY type)
"""

FLOW_SUMS = """
coalesce(sum(in_flow), 0)::DECIMAL(28, 2) AS in_flow_sum,
coalesce(sum(out_flow), 0)::DECIMAL(28, 2) AS out_flow_sum
"""


def transaction_flows_sql(relation: str, extra_columns: str = "") -> str:
    """Build SQL that adds direction, month, inflow and outflow columns to transactions.

    ``extra_columns`` is prepended to the select list and, if given, must end with a comma.
    """
    return f"""
    SELECT {extra_columns} user_id, transaction_date, transaction_type, mcc_group, amount_internal_currency,
           direction, date_trunc('month', transaction_date)::DATE AS month_year,
           if(direction = 'In', amount_internal_currency, 0)::DECIMAL(18, 2) AS in_flow,
           if(direction = 'Out', amount_internal_currency, 0)::DECIMAL(18, 2) AS out_flow
    FROM {relation} LEFT JOIN ({DIRECTIONS}) ON transaction_type = type
    """


def monthly_targets_sql(relation: str) -> str:
    """Build SQL that sums inflow and outflow by customer and month."""
    return f"""
    SELECT user_id, month_year, {FLOW_SUMS} FROM ({transaction_flows_sql(relation)})
    WHERE user_id IS NOT NULL AND month_year IS NOT NULL GROUP BY ALL
    """


def trailing_average_sql(relation: str, lookback_months: str = "5") -> str:
    """Build SQL for monthly totals and their trailing averages over prior active months."""
    return f"""
    SELECT *, avg(in_flow_sum) OVER earlier AS prev_monthly_in_flow_avg,
           avg(out_flow_sum) OVER earlier AS prev_monthly_out_flow_avg,
           count(*) OVER earlier = 0 AS is_new_customer
    FROM ({monthly_targets_sql(relation)})
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY month_year ROWS BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING)
    """


TRANSACTION_FLOWS = transaction_flows_sql("transactions")
MONTHLY_TARGETS = monthly_targets_sql("transactions")
TRAILING_FLOW_AVERAGE = trailing_average_sql("transactions")
ALL_HISTORY_AVERAGE = trailing_average_sql("transactions", "UNBOUNDED")

USER_TARGETS = f"""
SELECT user_id, {FLOW_SUMS} FROM ({TRANSACTION_FLOWS}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

RETURNING_USER_LOOKUP = f"""
SELECT user_id, avg(in_flow_sum) AS prev_monthly_in_flow_avg,
       avg(out_flow_sum) AS prev_monthly_out_flow_avg
FROM ({MONTHLY_TARGETS}) GROUP BY ALL
"""

NUMBERED_MONTHS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month_year) AS k
FROM ({MONTHLY_TARGETS})
"""

WEIGHTED_TRAILING_FLOW_AVERAGE = f"""
WITH months AS ({NUMBERED_MONTHS}),
pairs AS (
    SELECT m.user_id, m.month_year, e.in_flow_sum, e.out_flow_sum, 6 - (m.k - e.k) AS weight
    FROM months m LEFT JOIN months e ON e.user_id = m.user_id AND m.k - e.k BETWEEN 1 AND 5)
SELECT user_id, month_year, count(weight)::INT AS months_used,
       sum(weight::INT * in_flow_sum)::DOUBLE / sum(weight) AS weighted_in_flow_avg,
       sum(weight::INT * out_flow_sum)::DOUBLE / sum(weight) AS weighted_out_flow_avg
FROM pairs GROUP BY ALL
"""

BASELINE_ACCURACY = f"""
WITH months AS ({NUMBERED_MONTHS}),
totals AS (
    SELECT user_id, k, 'inflow' AS flow, in_flow_sum AS total FROM months
    UNION ALL SELECT user_id, k, 'outflow', out_flow_sum FROM months),
errors AS (
    SELECT m.flow, baseline, avg(e.total) - m.total::DOUBLE AS error
    FROM totals m JOIN totals e ON e.user_id = m.user_id AND e.flow = m.flow AND e.k < m.k
    JOIN (VALUES ('last_month', 1), ('trailing_five', 5), ('all_history', NULL)) b(baseline, span)
      ON span IS NULL OR m.k - e.k <= span
    GROUP BY m.user_id, m.k, m.flow, m.total, baseline)
SELECT flow, baseline, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors GROUP BY ALL
"""

HISTORY_DEFINITION_GAP = f"""
WITH gaps AS (
    SELECT month_year,
           abs(r.prev_monthly_in_flow_avg - a.prev_monthly_in_flow_avg) AS in_gap,
           abs(r.prev_monthly_out_flow_avg - a.prev_monthly_out_flow_avg) AS out_gap
    FROM ({TRAILING_FLOW_AVERAGE}) r JOIN ({ALL_HISTORY_AVERAGE}) a USING (user_id, month_year)
    JOIN ({NUMBERED_MONTHS}) USING (user_id, month_year) WHERE k > 6)
SELECT month_year, count(*) AS users, avg(in_gap) AS in_gap_mean, max(in_gap) AS in_gap_max,
       avg(out_gap) AS out_gap_mean, max(out_gap) AS out_gap_max
FROM gaps GROUP BY ALL
"""

_LOADED_BY_CUT_OFF = "(SELECT * FROM transactions WHERE loaded_on <= DATE '2016-07-31')"

RESTATE_LATE_HISTORY = f"""
SELECT * FROM (
    SELECT n.*, CASE
        WHEN o.user_id IS NULL THEN 'added'
        WHEN o.in_flow_sum != n.in_flow_sum OR o.out_flow_sum != n.out_flow_sum THEN 'totals'
        WHEN o.is_new_customer != n.is_new_customer
          OR abs(o.prev_monthly_in_flow_avg - n.prev_monthly_in_flow_avg) > 0.0001
          OR abs(o.prev_monthly_out_flow_avg - n.prev_monthly_out_flow_avg) > 0.0001 THEN 'history'
        END AS status
    FROM ({TRAILING_FLOW_AVERAGE}) n LEFT JOIN ({trailing_average_sql(_LOADED_BY_CUT_OFF)}) o
      ON o.user_id = n.user_id AND o.month_year = n.month_year)
WHERE status IS NOT NULL
"""
