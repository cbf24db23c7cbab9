"""DuckDB reference SQL for the feature queries."""

from cashtide.plans.flows_sql import ALL_HISTORY_AVERAGE, TRAILING_FLOW_AVERAGE
from cashtide.plans.settings import VOCABULARY

_AMOUNT = "coalesce(amount_internal_currency, 0)"


def _count_and_share_sql(
    prefix: str, predicate: str, denominator_predicate: str
) -> dict[str, str]:
    count = f"count(*) FILTER ({predicate})"
    numerator, denominator = (
        f"sum({_AMOUNT}) FILTER ({p})::DOUBLE"
        for p in (predicate, denominator_predicate)
    )
    return {
        f"{prefix}_count": count,
        f"{prefix}_share": f"if({count} = 0, 0, {numerator} / nullif({denominator}, 0))",
    }


def _category_aggregates_sql() -> str:
    agg_exprs = {
        "num_ttypes_seen": "count(DISTINCT transaction_type)",
        "num_mcc_groups_seen": "count(DISTINCT coalesce(mcc_group::VARCHAR, 'nan'))",
        **_count_and_share_sql("mcc_nan", "mcc_group IS NULL", "true"),
    }
    for code in VOCABULARY.mcc_groups:
        agg_exprs |= _count_and_share_sql(f"mcc_{code}", f"mcc_group = {code}", "true")
    for code in VOCABULARY.types:
        predicate = f"transaction_type = '{code}'"
        agg_exprs |= _count_and_share_sql(
            f"ttype_{code}", predicate, "transaction_type IS NOT NULL"
        )
    return ",\n".join(f"{agg_exprs[name]} AS {name}" for name in sorted(agg_exprs))


CATEGORY_AGGREGATES = _category_aggregates_sql()

USER_FEATURES = f"""
SELECT user_id, {CATEGORY_AGGREGATES} FROM transactions WHERE user_id IS NOT NULL GROUP BY 1
"""

MONTHLY_FEATURES = f"""
SELECT user_id, date_trunc('month', transaction_date)::DATE AS month_year, {CATEGORY_AGGREGATES}
FROM transactions WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
"""

TRAINING_TABLE = f"""
SELECT * FROM ({MONTHLY_FEATURES}) JOIN ({TRAILING_FLOW_AVERAGE}) USING (user_id, month_year)
"""

ALL_MONTHS_SCORING_TABLE = f"""
SELECT * FROM ({MONTHLY_FEATURES}) JOIN ({ALL_HISTORY_AVERAGE}) USING (user_id, month_year)
"""

SCORING_TABLE = (
    f"SELECT * FROM ({ALL_MONTHS_SCORING_TABLE}) WHERE month_year = '2016-07-01'"
)

SCORING_FEATURES = f"""
SELECT * EXCLUDE (month_year, in_flow_sum, out_flow_sum) FROM ({SCORING_TABLE})
"""


def _category_mix_sql(code_expr: str, known_codes_sql: str, column_aliases: str) -> str:
    return f"""
    WITH coded AS (
        SELECT user_id, {code_expr} AS code, {_AMOUNT} AS amount FROM transactions
        WHERE user_id IS NOT NULL),
    used AS (
        SELECT user_id, code, count(*) AS n, sum(amount) AS amount FROM coded
        WHERE code IS NOT NULL GROUP BY ALL),
    users AS (
        SELECT user_id, sum(amount) FILTER (code IS NOT NULL) AS volume,
               count(DISTINCT code) AS seen
        FROM coded GROUP BY ALL),
    listed AS (
        SELECT user_id, unnest(({known_codes_sql})) AS code FROM users
        UNION SELECT user_id, code FROM used)
    SELECT * FROM (
        SELECT user_id, code, coalesce(n, 0),
               if(n IS NULL, 0, amount::DOUBLE / nullif(volume::DOUBLE, 0)), seen
        FROM listed JOIN users USING (user_id) LEFT JOIN used USING (user_id, code)
    ) mix(user_id, {column_aliases})
    """


TYPE_MIX = _category_mix_sql(
    "transaction_type",
    "SELECT list(type) FROM transaction_types",
    "transaction_type, type_count, type_share, num_ttypes_seen",
)

MCC_MIX = _category_mix_sql(
    "coalesce(mcc_group::VARCHAR, 'nan')",
    "SELECT list_append(list(mcc_group::VARCHAR), 'nan') FROM mcc_groups",
    "mcc, mcc_count, mcc_share, num_mcc_groups_seen",
)
