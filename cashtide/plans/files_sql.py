"""DuckDB reference SQL for the transaction file queries."""

from cashtide.plans.exploration_sql import sample_user_ids_sql
from cashtide.plans.flows_sql import TRANSACTION_FLOWS
from cashtide.plans.profiling_sql import AMOUNT_SUM
from cashtide.schema import BASE_TRANSACTION_COLUMNS

_TRANSACTION_COLUMNS_SQL = ", ".join(BASE_TRANSACTION_COLUMNS)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_TEXT_FIELD_EXPRS = ", ".join(
    f"nullif(nullif(nullif(l.fields[list_position(h.fields, '{name}')], ''), 'NA'), 'NaN') {alias}"
    for name, alias in zip(
        BASE_TRANSACTION_COLUMNS, ("u", "d", "transaction_type", "g", "a"), strict=True
    )
)

VALIDATED_LINES = rf"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(?:{_CSV_FIELD_PATTERN})*') THEN [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM inbox_lines),
texts AS (
    SELECT l.file_name, l.raw_line, list_has_all(h.fields, {list(BASE_TRANSACTION_COLUMNS)}) AS has_columns,
           len(l.fields) = len(h.fields) AS has_shape, {_TEXT_FIELD_EXPRS}
    FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
    WHERE l.line_no != 1 AND l.raw_line != ''),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(u, '-?\d+') THEN try_cast(u AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(d, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND d[:4] != '0000' THEN try_cast(d[:10] AS DATE) END AS transaction_date,
        CASE WHEN regexp_full_match(g, '-?\d+(\.0)?') THEN try_cast(g AS INT) END AS mcc_group,
        CASE WHEN regexp_full_match(a, '-?\d+(\.\d\d?)?') THEN try_cast(a AS DECIMAL(18, 2))
            END AS amount_internal_currency
    FROM texts)
SELECT file_name, raw_line, {_TRANSACTION_COLUMNS_SQL}, CASE
    WHEN has_columns IS NOT TRUE THEN 'missing_column'
    WHEN has_shape IS NOT TRUE THEN 'bad_shape'
    WHEN u IS NOT NULL AND user_id IS NULL THEN 'bad_user_id'
    WHEN d IS NOT NULL AND transaction_date IS NULL THEN 'bad_date'
    WHEN g IS NOT NULL AND mcc_group IS NULL THEN 'bad_mcc_group'
    WHEN a IS NOT NULL AND amount_internal_currency IS NULL THEN 'bad_amount'
    END AS reason
FROM typed
"""

ACCEPTED_ROWS = f"SELECT file_name, {_TRANSACTION_COLUMNS_SQL} FROM ({VALIDATED_LINES}) WHERE reason IS NULL"

REJECTED_LINES = f"""
SELECT file_name, raw_line, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

SORTED_TRANSACTIONS = f"SELECT {_TRANSACTION_COLUMNS_SQL} FROM transactions ORDER BY transaction_date NULLS LAST"

SAMPLE_MONTH_EXTRACT = f"""
SELECT {_TRANSACTION_COLUMNS_SQL}, direction FROM ({TRANSACTION_FLOWS})
WHERE month_year = '2016-07-01' AND user_id IN ({sample_user_ids_sql("transactions", 200)})
"""

MONTH_LABEL = "coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS month_label"

MONTHLY_EXTRACT_TOTALS = f"""
SELECT {MONTH_LABEL}, count(*) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT transaction_type) FILTER (transaction_type NOT IN ('', 'NA', 'NaN'))
           AS type_codes,
       count(DISTINCT mcc_group) AS mcc_codes, {AMOUNT_SUM},
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM transactions GROUP BY ALL
"""
