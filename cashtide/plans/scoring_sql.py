"""DuckDB reference SQL for the queries on the deployed models."""

from cashtide.plans.evaluation_sql import ERROR_METRICS, accuracy_metrics_sql
from cashtide.plans.features_sql import (
    CATEGORY_AGGREGATES,
    SCORING_TABLE,
    ALL_MONTHS_SCORING_TABLE,
)
from cashtide.plans.files_sql import ACCEPTED_ROWS
from cashtide.plans.flows_sql import (
    FLOW_SUMS,
    RETURNING_USER_LOOKUP,
    transaction_flows_sql,
)
from cashtide.plans.settings import VOCABULARY
from cashtide.schema import ESTIMATE_TYPES, FLOWS, PREDICTION_COLUMNS

_PREDICTION_COLUMNS_SQL = ", ".join(PREDICTION_COLUMNS)
_INPUT_VALUES = ", ".join(f"{name}::DOUBLE" for name in VOCABULARY.model_inputs)
_LEAF_SUM_EXPRS = ", ".join(
    f"sum(leaf ORDER BY tree_id) FILTER (flow = '{flow.name}' AND estimate = '{estimate_type}')"
    f" AS {flow.prediction(estimate_type)}"
    for flow in FLOWS
    for estimate_type in ESTIMATE_TYPES
)


def _scoring_ctes(features_query: str, key_columns: str) -> str:
    """Build CTEs ending in ``leaves`` (one row per key and tree) and ``scored`` (one per key)."""
    return f"""
    RECURSIVE inputs AS MATERIALIZED (SELECT *, [{_INPUT_VALUES}] AS x FROM ({features_query})),
    splits AS MATERIALIZED (
        SELECT * EXCLUDE (feature_names),
               list_position({VOCABULARY.model_inputs}, feature_names[feature + 1]) AS place
        FROM (SELECT tree_id, flow, unnest(range(len(threshold))) AS node,
                     unnest(split_feature) AS feature, unnest(threshold) AS threshold,
                     unnest(missing_left) AS missing_left, unnest(left_child) AS left_child,
                     unnest(right_child) AS right_child
              FROM model_trees)
        JOIN model_features USING (flow)),
    walk AS (
        SELECT {key_columns}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
        FROM inputs
        UNION ALL
        SELECT {key_columns}, tree_id,
               if(coalesce(x[place] <= threshold, missing_left), left_child, right_child)
        FROM walk JOIN splits USING (tree_id, node) JOIN inputs USING ({key_columns})),
    leaves AS (
        SELECT {key_columns}, tree_id, flow, estimate, leaf_value[-node] AS leaf
        FROM walk JOIN model_trees USING (tree_id) WHERE node < 0),
    scored AS MATERIALIZED (
        SELECT * FROM inputs
        JOIN (SELECT {key_columns}, {_LEAF_SUM_EXPRS} FROM leaves GROUP BY ALL) USING ({key_columns}))
    """


PREDICT_FLOWS = f"""
WITH {_scoring_ctes(SCORING_TABLE, "user_id")}
SELECT user_id, is_new_customer, {_PREDICTION_COLUMNS_SQL} FROM scored
"""

MODEL_STAGE_ERRORS = f"""
WITH {_scoring_ctes(SCORING_TABLE, "user_id")},
stages AS (
    SELECT flow, row_number() OVER so_far::INT AS trees_used, sum(leaf) OVER so_far AS pred,
           if(flow = 'inflow', in_flow_sum, out_flow_sum) AS target
    FROM leaves JOIN inputs USING (user_id) WHERE estimate = 'point'
    WINDOW so_far AS (PARTITION BY user_id, flow ORDER BY tree_id))
SELECT flow, trees_used, {ERROR_METRICS} FROM stages GROUP BY ALL
"""

BACKTEST_ACCURACY = f"""
WITH {_scoring_ctes(ALL_MONTHS_SCORING_TABLE, "user_id, month_year")}
{accuracy_metrics_sql("scored", "month_year, flow, segment")}
"""

_SCHEDULED_TABLES = f"""
WITH booked AS (
    FROM ({transaction_flows_sql("transactions", "loaded_on,")})
    WHERE user_id IS NOT NULL AND month_year IS NOT NULL),
runs AS (
    SELECT user_id, month_year AS run_month, {CATEGORY_AGGREGATES}, {FLOW_SUMS}
    FROM booked WHERE loaded_on <= last_day(month_year) + 5 GROUP BY 1, 2),
known AS (
    SELECT user_id, run_month,
           coalesce(sum(in_flow), 0)::DOUBLE / count(DISTINCT month_year) prev_monthly_in_flow_avg,
           coalesce(sum(out_flow), 0)::DOUBLE / count(DISTINCT month_year) prev_monthly_out_flow_avg
    FROM runs JOIN booked USING (user_id)
    WHERE month_year < run_month AND loaded_on <= last_day(run_month) + 5 GROUP BY 1, 2)
SELECT *, prev_monthly_in_flow_avg IS NULL AS is_new_customer
FROM runs LEFT JOIN known USING (user_id, run_month)
"""

SCHEDULED_PREDICTIONS = f"""
WITH {_scoring_ctes(_SCHEDULED_TABLES, "user_id, run_month")}
SELECT user_id, run_month, is_new_customer, {_PREDICTION_COLUMNS_SQL}, in_flow_sum, out_flow_sum,
       run_month = max(run_month) OVER (PARTITION BY user_id) AS is_current
FROM scored
"""

INBOX_SCORING_TABLE = f"""
SELECT *, prev_monthly_in_flow_avg IS NULL AS is_new_customer
FROM (
    SELECT user_id, count(*) AS row_count, {CATEGORY_AGGREGATES}, {FLOW_SUMS}
    FROM ({transaction_flows_sql(f"({ACCEPTED_ROWS})")}) WHERE user_id IS NOT NULL GROUP BY 1)
LEFT JOIN ({RETURNING_USER_LOOKUP}) USING (user_id)
"""

INBOX_SCORES_WITH_ROW_COUNTS = f"""
WITH {_scoring_ctes(INBOX_SCORING_TABLE, "user_id")}
SELECT user_id, row_count, is_new_customer, {_PREDICTION_COLUMNS_SQL}, in_flow_sum, out_flow_sum FROM scored
"""

INBOX_SCORES = f"SELECT * EXCLUDE (row_count) FROM ({INBOX_SCORES_WITH_ROW_COUNTS})"


def _dictionary_entries_sql(table: str, code_column: str, value_column: str) -> str:
    return f"""
    SELECT '{code_column}' AS asset, {code_column}::VARCHAR AS entry, last({value_column} ORDER BY line_no) AS detail,
           row_number() OVER (ORDER BY min(line_no)) - 1 AS number
    FROM {table} GROUP BY {code_column}
    """


MODEL_FOLDER_INVENTORY = f"""
{_dictionary_entries_sql("transaction_types", "type", "direction")}
UNION ALL {_dictionary_entries_sql("mcc_groups", "mcc_group", "explanation")}
UNION ALL SELECT flow || '_features', unnest(feature_names), NULL, unnest(range(len(feature_names)))
          FROM model_features
UNION ALL SELECT 'model', flow || '_' || estimate, NULL, count(*) FROM model_trees GROUP BY 2
UNION ALL SELECT 'lookup', 'returning_users', NULL, count(*) FROM ({RETURNING_USER_LOOKUP})
"""
