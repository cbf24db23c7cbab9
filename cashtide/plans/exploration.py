"""Exploratory queries on customers' monthly flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.execution import new_scratch_folder
from cashtide.jobs.exploration import explore
from cashtide.operators import sampling, series
from cashtide.plans.settings import SAMPLE_SEED, TRAJECTORY_SAMPLE_SIZE
from cashtide.sources.warehouse import Warehouse


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its autocorrelation and volatility summary."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_folder(spark, "exploration")
    return explore(
        warehouse.transactions,
        warehouse.directions,
        output_dir,
        TRAJECTORY_SAMPLE_SIZE,
        SAMPLE_SEED,
    )


def monthly_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's mean inflow and outflow per active customer in long format."""
    return series.monthly_flow_trend(Warehouse(spark, data_dir).monthly_totals)


def customer_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts and flow statistics for new and returning customers."""
    return series.customer_segment_trend(Warehouse(spark, data_dir).monthly_totals)


def flow_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's flow autocorrelation at lags of one and two active months."""
    return series.flow_autocorrelation(Warehouse(spark, data_dir).monthly_totals)


def flow_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation of each customer's monthly flows."""
    return series.flow_volatility(Warehouse(spark, data_dir).monthly_totals)


def approx_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize autocorrelation and volatility across customers using approximate quartiles."""
    customer_stats = series.compute_series_statistics(
        Warehouse(spark, data_dir).monthly_totals
    )
    return series.approx_series_summary(customer_stats)


def user_flow_trajectories(
    spark: SparkSession,
    data_dir: str,
    size: int = TRAJECTORY_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return the monthly flows of randomly sampled customers."""
    warehouse = Warehouse(spark, data_dir)
    return sampling.user_flow_trajectories(
        warehouse.transactions, warehouse.directions, size, seed
    )
