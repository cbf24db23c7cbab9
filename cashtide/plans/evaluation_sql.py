"""DuckDB reference SQL for the exact accuracy queries."""

ERROR_METRICS = """
count(*) AS n, sqrt(avg((pred - target::DOUBLE) ** 2)) AS rmse,
avg(abs(pred - target::DOUBLE)) AS mae
"""


def evaluation_cases_sql(predictions: str) -> str:
    """Build SQL that unpivots predictions to one row per prediction and flow."""
    return " UNION ALL ".join(f"""
        SELECT *, '{direction}flow' AS flow, if(is_new_customer, 'new', 'returning') AS segment,
               {direction}_flow_sum AS target, {direction}_flow_sum_pred AS pred,
               {direction}_flow_sum_pred_lo AS pred_lo, {direction}_flow_sum_pred_hi AS pred_hi
        FROM {predictions}
        """ for direction in ("in", "out"))


def accuracy_metrics_sql(predictions: str, keys: str) -> str:
    """Build SQL that computes accuracy metrics grouped by ``keys``."""
    return f"""
    SELECT {keys}, n, rmse,
           CASE WHEN n < 2 THEN NULL WHEN constant THEN (rmse = 0)::DOUBLE
                ELSE 1 - rmse * rmse / variance END AS r2,
           mae, bound_coverage
    FROM (
        SELECT {keys}, {ERROR_METRICS}, min(target) = max(target) AS constant, var_pop(target) AS variance,
               count(*) FILTER (target::DOUBLE BETWEEN pred_lo AND pred_hi) / count(*)
                   AS bound_coverage
        FROM ({evaluation_cases_sql(predictions)}) GROUP BY ALL)
    """


ARCHIVED_CASES = evaluation_cases_sql("past_predictions")

_LATEST_PREDICTIONS = """(
SELECT * FROM past_predictions
QUALIFY row_number() OVER (PARTITION BY user_id, run_month ORDER BY scored_at DESC) = 1)
"""

SEGMENT_ACCURACY = accuracy_metrics_sql("past_predictions", "flow, segment")
ACCURACY_BY_MONTH = accuracy_metrics_sql(
    _LATEST_PREDICTIONS, "run_month, flow, segment"
)

INTERVAL_OUTCOMES = f"""
WITH outcomes AS (
    SELECT *, target::DOUBLE AS x, CASE
        WHEN pred_lo IS NULL OR pred_hi IS NULL THEN 'missing' WHEN pred_lo > pred_hi THEN 'crossed'
        WHEN x < pred_lo THEN 'below' WHEN x > pred_hi THEN 'above' ELSE 'covered' END AS outcome
    FROM ({ARCHIVED_CASES}))
SELECT flow, segment, outcome, count(*) AS n,
       avg(CASE outcome WHEN 'below' THEN pred_lo - x WHEN 'above' THEN x - pred_hi END)
           AS mean_miss,
       count(*) / sum(count(*)) OVER (PARTITION BY flow, segment) AS share
FROM outcomes GROUP BY flow, segment, outcome
"""

PREDICTION_DIAGNOSTICS = f"""
SELECT user_id, run_month, flow, segment, target, pred, pred_lo, pred_hi,
       pred - target::DOUBLE AS residual, pred_hi - pred_lo AS bound_size
FROM ({ARCHIVED_CASES})
"""

ACTUAL_VS_PREDICTED_GRID = f"""
SELECT flow, segment, floor(target::DECIMAL(28, 2) * 0.01)::BIGINT AS actual_cell,
       floor(pred / 100)::BIGINT AS predicted_cell, count(*) AS n
FROM ({ARCHIVED_CASES}) GROUP BY ALL
"""

RESIDUALS_BY_TARGET_DECILE = f"""
SELECT flow, segment, decile::INT AS decile, count(*) AS n, min(target) AS target_min,
       max(target) AS target_max, avg(residual) AS mean_residual, avg(abs(residual)) AS mae
FROM (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY flow, segment ORDER BY target) - 1)
                  // count(*) OVER (PARTITION BY flow, segment) AS decile
    FROM ({PREDICTION_DIAGNOSTICS}))
GROUP BY ALL
"""

INTERVAL_WIDTH_BOXPLOT = f"""
WITH widths AS (
    SELECT flow, segment, bound_size AS w FROM ({PREDICTION_DIAGNOSTICS}) WHERE w IS NOT NULL),
boxes AS (
    SELECT flow, segment, count(*) AS n, quantile_cont(w, 0.25) AS q1,
           quantile_cont(w, 0.5) AS median, quantile_cont(w, 0.75) AS q3
    FROM widths GROUP BY ALL)
SELECT flow, segment, n, q1, median, q3,
       least(q1, min(w) FILTER (w >= q1 - 1.5 * (q3 - q1))) AS whisker_lo,
       greatest(q3, max(w) FILTER (w <= q3 + 1.5 * (q3 - q1))) AS whisker_hi,
       count(*) FILTER (w < q1 - 1.5 * (q3 - q1) OR w > q3 + 1.5 * (q3 - q1)) AS outliers
FROM widths JOIN boxes USING (flow, segment) GROUP BY flow, segment, n, q1, median, q3
"""

CALIBRATE_INTERVALS = f"""
WITH misses AS (
    SELECT flow, segment, greatest(pred_lo - target::DOUBLE, target::DOUBLE - pred_hi) AS miss,
           run_month = (SELECT max(run_month) FROM past_predictions) AS is_test
    FROM ({evaluation_cases_sql(_LATEST_PREDICTIONS)}) WHERE pred_lo IS NOT NULL AND pred_hi IS NOT NULL),
margins AS (
    SELECT flow, segment, count(*) AS n_calibration,
           list(miss ORDER BY miss)[least(count(*), ceil(9 * (count(*) + 1) / 10)::BIGINT)]
               AS margin
    FROM misses WHERE NOT is_test GROUP BY ALL)
SELECT flow, segment, n_calibration, count(*) AS n_test, margin,
       avg((miss <= 0)::INT) AS coverage_before, avg((miss <= margin)::INT) AS coverage_after
FROM misses JOIN margins USING (flow, segment) WHERE is_test GROUP BY ALL
"""

REFRESH_SCHEDULE_ACCURACY = f"""
WITH kept AS (
    SELECT *, datediff('month', min(run_month) OVER (), run_month) AS month FROM past_predictions
    QUALIFY row_number() OVER (
        PARTITION BY user_id, date_trunc('month', run_month) ORDER BY scored_at DESC) = 1),
planned AS (SELECT *, unnest([1, 2, 3]) AS every_months FROM ({evaluation_cases_sql("kept")})),
served AS (
    SELECT c.every_months, c.flow, c.target, c.month - s.month AS age, s.pred, s.pred_lo, s.pred_hi
    FROM planned c ASOF LEFT JOIN (FROM planned WHERE month % every_months = 0) s
      ON c.user_id = s.user_id AND c.flow = s.flow AND c.every_months = s.every_months
     AND c.month > s.month
    WHERE c.month > 0)
SELECT every_months, flow, n, unserved, mean_age, rmse, mae, bound_coverage FROM (
    SELECT every_months, flow, {ERROR_METRICS}, count(*) - count(age) AS unserved, avg(age) AS mean_age,
           count(*) FILTER (target::DOUBLE BETWEEN pred_lo AND pred_hi) / nullif(count(age), 0)
               AS bound_coverage
    FROM served GROUP BY ALL)
"""
