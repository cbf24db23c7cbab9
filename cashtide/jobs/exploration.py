"""Exploratory analysis: profile the transaction history and measure cash-flow predictability."""

from __future__ import annotations

from posixpath import join

from pyspark.sql import DataFrame

from cashtide.execution import cached, map_concurrently
from cashtide.operators import series
from cashtide.operators.flows import Directions, compute_monthly_targets
from cashtide.operators.profiling import profile_columns
from cashtide.operators.sampling import label_trajectories, sample_rows_by_user
from cashtide.schema import MEASURE_COLUMNS
from cashtide.sources.csv_tables import export_table


def explore(
    transactions: DataFrame,
    directions: Directions,
    output_folder: str,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Write the exploration tables as CSV under ``report/`` and return the series summary.

    The tables are ``series_summary`` (autocorrelation and volatility across customers),
    ``column_profile``, ``monthly_flow_trend`` and ``sampled_trajectories``.
    """
    with cached(compute_monthly_targets(transactions, directions)) as monthly_df:
        table_builders = {
            "series_summary": lambda: series.series_summary(
                series.compute_series_statistics(monthly_df)
            ),
            "column_profile": lambda: profile_columns(transactions, MEASURE_COLUMNS),
            "monthly_flow_trend": lambda: series.monthly_flow_trend(monthly_df),
            "sampled_trajectories": lambda: label_trajectories(
                sample_rows_by_user(monthly_df, sample_size, seed)
            ),
        }

        def export_report(name: str) -> DataFrame:
            return export_table(
                table_builders[name](), join(output_folder, "report", name)
            )

        return map_concurrently(monthly_df.sparkSession, export_report, table_builders)[
            "series_summary"
        ]
