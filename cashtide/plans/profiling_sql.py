"""DuckDB reference SQL for the exact profiling and audit queries."""

from cashtide.plans.flows_sql import DIRECTIONS
from cashtide.schema import MEASURE_COLUMNS, TRANSACTIONS_SCHEMA

AMOUNT_SUM = "coalesce(sum(amount_internal_currency), 0)::DECIMAL(28, 2) AS amount_sum"

QUARTILES = """
quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
"""


def _column_profile_sql(column_name: str, data_type: str) -> str:
    numeric_expr = column_name if column_name in MEASURE_COLUMNS else "NULL"
    zero_count_expr = (
        "count(*) FILTER (x = 0)" if column_name in MEASURE_COLUMNS else "NULL"
    )
    date_expr = column_name if data_type == "date" else "NULL"
    return f"""
    SELECT '{column_name}' AS column_name, '{data_type}' AS data_type, count(value) AS non_null,
           count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values,
           {zero_count_expr}::BIGINT AS zeros, min(x) AS min_value, max(x) AS max_value,
           avg(exact)::DOUBLE AS mean, stddev_samp(x) AS std, {QUARTILES},
           min(day) AS first_date, max(day) AS last_date
    FROM (SELECT {column_name} AS value, {numeric_expr}::DOUBLE AS x, {numeric_expr}::DECIMAL(18, 2) AS exact,
                 {date_expr}::DATE AS day
          FROM transactions)
    """


PROFILE_COLUMNS = "UNION ALL".join(
    _column_profile_sql(field.name, field.dataType.simpleString())
    for field in TRANSACTIONS_SCHEMA
)

PROFILE_FREQUENT_VALUES = """
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (amount_internal_currency, loaded_on))::VARCHAR
             FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS position,
       value, count(*) AS row_count, count(*) / (SELECT count(*) FROM transactions) AS share
FROM cells GROUP BY column_name, value QUALIFY position <= 10
"""

PROFILE_AMOUNT_HISTOGRAM = """
WITH cents AS (
    SELECT (amount_internal_currency::DECIMAL(28, 2) * 100)::HUGEINT AS x FROM transactions
    WHERE amount_internal_currency IS NOT NULL),
ranged AS (SELECT x, min(x) OVER () AS a, max(x) OVER () AS b FROM cents),
counts AS (
    SELECT if(a = b, 0, least(50 * (x - a) // nullif(b - a, 0), 49)) AS bin, count(*) AS n
    FROM ranged GROUP BY ALL),
bins AS (
    SELECT unnest(range(if(a = b, 1, 50))) AS bin, a, b FROM (SELECT DISTINCT a, b FROM ranged))
SELECT bin::INT AS bin, (50 * a + bin * (b - a)) / 5000 AS lower_edge,
       (50 * a + (bin + 1) * (b - a)) / 5000 AS upper_edge, coalesce(n, 0) AS row_count
FROM bins LEFT JOIN counts USING (bin)
"""

PROFILE_DUPLICATE_ROWS = """
SELECT user_id, transaction_date, transaction_type, mcc_group, amount_internal_currency,
       count(*) AS copies, min(loaded_on) AS first_loaded_on, max(loaded_on) AS last_loaded_on
FROM transactions GROUP BY ALL HAVING copies > 1
"""

PROFILE_MISSING_PATTERNS = f"""
SELECT user_id IS NULL AS no_user, transaction_date IS NULL AS no_date,
       transaction_type IS NULL AS no_type, mcc_group IS NULL AS no_mcc,
       amount_internal_currency IS NULL AS no_amount, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM transactions) AS share, {AMOUNT_SUM}
FROM transactions GROUP BY 1, 2, 3, 4, 5
"""

PROFILE_LOAD_DELAYS = f"""
SELECT *, sum(row_count) OVER (ORDER BY grace_days) / sum(row_count) OVER () AS share_on_time
FROM (
    SELECT greatest(loaded_on - last_day(transaction_date), 0)::INT AS grace_days,
           count(*) AS row_count, {AMOUNT_SUM}
    FROM transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)
"""

UNKNOWN_CODE_AUDIT = f"""
WITH findings AS (
    SELECT 'unknown_type' AS problem, transaction_type AS code, * FROM transactions
    WHERE transaction_type IS NOT NULL
      AND transaction_type NOT IN (SELECT type FROM transaction_types)
    UNION ALL
    SELECT 'no_direction', transaction_type, * FROM transactions
    WHERE transaction_type IN (
        SELECT type FROM ({DIRECTIONS}) WHERE coalesce(direction, '') NOT IN ('In', 'Out'))
    UNION ALL
    SELECT 'unknown_mcc', mcc_group::VARCHAR, * FROM transactions
    WHERE mcc_group IS NOT NULL AND mcc_group NOT IN (SELECT mcc_group FROM mcc_groups))
SELECT problem, code, count(*) AS row_count, count(DISTINCT user_id) AS users, {AMOUNT_SUM},
       min(transaction_date) AS first_date
FROM findings GROUP BY ALL
"""
