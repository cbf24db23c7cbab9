"""DuckDB reference SQL for the feature-selection queries."""

from cashtide.plans.features_sql import MONTHLY_FEATURES, TRAINING_TABLE
from cashtide.plans.settings import VOCABULARY
from cashtide.schema import HISTORY_FEATURES, TOTAL_COLUMNS

_COLUMNS = [*VOCABULARY.category_features, *TOTAL_COLUMNS, *HISTORY_FEATURES]


def pearson_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two non-null columns; null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _unpivot_sql(query: str) -> str:
    return f"""
    UNPIVOT (SELECT user_id, month_year, COLUMNS(* EXCLUDE (user_id, month_year))::DOUBLE
             FROM ({query}))
    ON COLUMNS(* EXCLUDE (user_id, month_year)) INTO NAME name VALUE x
    """


_CORRELATION_CTES = f"""
names AS (SELECT unnest({_COLUMNS}) AS name, unnest(range({len(_COLUMNS)}))::INT AS position),
cells AS MATERIALIZED (SELECT * FROM ({_unpivot_sql(TRAINING_TABLE)}) JOIN names USING (name)),
measured AS MATERIALIZED (
    SELECT a.position AS a, b.position AS b, count(*) AS n, {pearson_sql("a.x", "b.x")} AS correlation
    FROM cells a JOIN cells b USING (user_id, month_year)
    WHERE a.position > b.position GROUP BY ALL),
matrix AS MATERIALIZED (
    SELECT x.position AS a, y.position AS b, x.name AS col_a, y.name AS col_b,
           coalesce(n, 0) AS n, correlation
    FROM names x JOIN names y ON x.position > y.position
    LEFT JOIN measured m ON m.a = x.position AND m.b = y.position),
scores AS MATERIALIZED (
    SELECT name, position, if(name = 'out_flow_sum', 1, abs(correlation)) AS score
    FROM names LEFT JOIN matrix
      ON (col_a = name AND col_b = 'out_flow_sum') OR (col_b = name AND col_a = 'out_flow_sum'))
"""

CORRELATION_MATRIX = (
    f"WITH {_CORRELATION_CTES} SELECT col_a, col_b, n, correlation FROM matrix"
)

CORRELATED_GROUPS = f"""
WITH {_CORRELATION_CTES}
SELECT col_a AS column_name, list(col_b ORDER BY b) AS earlier_columns
FROM matrix WHERE abs(correlation) > 0.90 GROUP BY ALL
"""

TARGET_CORRELATION = f"""
WITH {_CORRELATION_CTES}, others AS (SELECT * FROM scores WHERE name != 'out_flow_sum')
SELECT name AS column_name, score AS abs_correlation,
       position IS NOT DISTINCT FROM (
           SELECT min(position) FROM others
           WHERE score >= (SELECT max(score) FROM others) - 1e-12) AS is_best
FROM others
"""


def _pruning_ctes(protected_columns: list[str]) -> str:
    """Build CTEs ending in ``dropped``, which maps each pruned column to its group's best one."""
    return f"""
    RECURSIVE {_CORRELATION_CTES},
    members AS MATERIALIZED (
        SELECT position AS visit, name, coalesce(score, -1) AS score, -1 AS place FROM scores
        UNION ALL
        SELECT a, name, coalesce(score, -1), b FROM matrix JOIN scores ON position = b
        WHERE abs(correlation) > 0.90),
    walk(visit, losers, winners) AS (
        SELECT 0, []::VARCHAR[], []::VARCHAR[]
        UNION ALL
        SELECT visit + 1, losers || beaten, winners || [winner FOR loser IN beaten]
        FROM (
            SELECT *,
                [n FOR n IN rivals IF n != winner AND n NOT IN {protected_columns}::VARCHAR[]] AS beaten
            FROM (
                SELECT visit, losers, winners, list(name) AS rivals,
                       arg_min(name, place) FILTER (score >= best - 1e-12) AS winner
                FROM (
                    SELECT *, max(score) OVER () AS best FROM walk JOIN members USING (visit)
                    WHERE NOT list_contains(losers, name))
                GROUP BY ALL))),
    dropped AS (
        SELECT unnest(losers) AS name, unnest(winners) AS winner FROM walk
        WHERE visit = {len(_COLUMNS)})
    """


PRUNE_CORRELATED = f"""
WITH {_pruning_ctes([])}
SELECT name AS column_name, position, winner IS NULL AS kept, winner AS dropped_for
FROM names LEFT JOIN dropped USING (name)
"""

PRUNED_COLUMN_TOTALS = f"""
WITH {_pruning_ctes(list(TOTAL_COLUMNS))}
SELECT name AS column_name, (SELECT count(*) FROM cells WHERE name = 'in_flow_sum') AS row_count,
       count(x) AS non_null, coalesce(sum(x), 0) AS total
FROM names ANTI JOIN dropped USING (name) LEFT JOIN cells USING (name) GROUP BY name
"""


def _mean_rank_sql(column: str) -> str:
    return f"""
    rank() OVER (PARTITION BY feature, target ORDER BY {column})
    + (count(*) OVER (PARTITION BY feature, target, {column}) - 1) / 2
    """


TARGET_RANK_CORRELATION = f"""
WITH cells AS ({_unpivot_sql(TRAINING_TABLE)}),
pairs AS (
    SELECT f.name AS feature, t.name AS target, round(f.x, 9) AS x, t.x AS y
    FROM cells f JOIN cells t USING (user_id, month_year) WHERE t.name IN {TOTAL_COLUMNS}),
ranks AS (SELECT feature, target, {_mean_rank_sql("x")} AS rx, {_mean_rank_sql("y")} AS ry FROM pairs),
wanted AS (
    SELECT feature, unnest({list(TOTAL_COLUMNS)}) AS target
    FROM (SELECT unnest({VOCABULARY.model_inputs}) AS feature))
SELECT feature, target, count(rx) AS n, {pearson_sql("rx", "ry")} AS rank_correlation
FROM wanted LEFT JOIN ranks USING (feature, target) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT name AS feature, round(x, 9) AS x, month_year = '2016-07-01' AS is_current
    FROM ({_unpivot_sql(MONTHLY_FEATURES)}) WHERE month_year <= '2016-07-01'),
gaps AS (
    SELECT feature, is_current, abs(
        sum(is_current::INT) OVER up_to / nullif(sum(is_current::INT) OVER whole, 0)
        - sum(1 - is_current::INT) OVER up_to / nullif(sum(1 - is_current::INT) OVER whole, 0)
    ) AS gap
    FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, count(*) FILTER (NOT is_current) AS n_earlier,
       count(*) FILTER (is_current) AS n_current, max(gap) AS max_gap
FROM (SELECT unnest({VOCABULARY.category_features}) AS feature) LEFT JOIN gaps USING (feature)
GROUP BY ALL
"""
