"""Task count scales with input size, while task size stays bounded and results are unchanged."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.execution import (
    checkpoint,
    count_by_partition,
    estimate_post_shuffle_tasks,
)
from cashtide.jobs.preparation import prepare_training
from cashtide.jobs.scoring import score_transactions
from cashtide.operators import features
from cashtide.plans import features as feature_plans
from cashtide.plans import scoring, training
from cashtide.schema import AMOUNT_COLUMN
from cashtide.sources import parquet_tables
from cashtide.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_booking, transactions
from tests.warehouses import write_warehouse

NUM_CUSTOMERS = 1000
BOOKINGS = [
    make_booking(
        user_id,
        booking_date,
        code,
        mcc=user_id % 5,
        amount=1 + (user_id * multiplier) % 97,
    )
    for user_id in range(NUM_CUSTOMERS)
    for booking_date in ("2016-06-05", "2016-07-05")
    for code, multiplier in (("wag", 7), ("pos", 3))
]
ROWS_PER_TASK = 100


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory, small_dir) -> str:
    folder = write_warehouse(
        tmp_path_factory.mktemp("history"), small_dir, transactions=BOOKINGS
    )
    path = f"{folder}/transactions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=ROWS_PER_TASK // 4)
    return folder


@pytest.fixture(scope="module")
def one_row_group_dir(tmp_path_factory, small_dir) -> str:
    folder = write_warehouse(
        tmp_path_factory.mktemp("unsplit"), small_dir, transactions=BOOKINGS
    )
    assert pq.read_metadata(f"{folder}/transactions.parquet").num_row_groups == 1
    return folder


def get_max_partition_size(df: DataFrame) -> int:
    return df.select(F.spark_partition_id()).toPandas().value_counts().max()


def test_large_table_is_scanned_in_bounded_partitions(
    spark, history_dir, monkeypatch, configure
):
    configure("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(parquet_tables, "ROWS_PER_SCAN", ROWS_PER_TASK)
    original_conf = spark.conf.getAll
    warehouse = Warehouse(spark, history_dir)
    assert get_max_partition_size(warehouse.transactions) <= 2 * ROWS_PER_TASK
    assert (
        warehouse.transactions.sparkSession is spark
        and spark.conf.getAll == original_conf
    )
    assert_same_rows(warehouse.transactions, warehouse.table("transactions"))


@pytest.mark.parametrize(
    "query",
    [
        feature_plans.monthly_features,
        feature_plans.user_features,
        feature_plans.build_training_table,
        feature_plans.scoring_features,
    ],
)
def test_feature_rows_per_task_are_bounded(spark, history_dir, monkeypatch, query):
    expected = query(spark, history_dir).toArrow()
    monkeypatch.setattr(features, "TRANSACTIONS_PER_TASK", ROWS_PER_TASK)
    partitioned_df = query(spark, history_dir)
    assert get_max_partition_size(partitioned_df) <= ROWS_PER_TASK
    assert_same_rows(partitioned_df, expected)


class TaskCountCaptured(Exception):
    """Raised by a stub to abort a query and pass its task sizing details to the test."""


@pytest.mark.parametrize(
    ("query", "bookings"),
    [
        (training.challenge_deployed_models, len(BOOKINGS) // 2),
        (training.fit_point_models, len(BOOKINGS)),
        (training.fit_quantile_models, len(BOOKINGS)),
        (training.forecast_next_month, len(BOOKINGS)),
        (training.prepare_training, len(BOOKINGS)),
        (training.rolling_retrain_backtest, len(BOOKINGS)),
        (training.select_flow_features, len(BOOKINGS)),
        (training.train_flow_models, len(BOOKINGS)),
        (feature_plans.training_table, len(BOOKINGS)),
        (scoring.backtest_deployed_models, len(BOOKINGS)),
    ],
)
def test_task_count_scales_with_input_size(
    spark, history_dir, monkeypatch, query, bookings
):
    def capture_task_count(df, keys, tasks):
        raise TaskCountCaptured(tasks)

    monkeypatch.setattr(features, "spread", capture_task_count)
    with pytest.raises(TaskCountCaptured) as exc_info:
        query(spark, history_dir)
    assert exc_info.value.args == (bookings / features.TRANSACTIONS_PER_TASK,)


@pytest.mark.parametrize(
    "query",
    [
        training.fit_point_models,
        training.fit_quantile_models,
        training.forecast_next_month,
        training.prepare_training,
        training.rolling_retrain_backtest,
        training.select_flow_features,
        feature_plans.training_table,
        scoring.backtest_deployed_models,
    ],
)
def test_category_aggregates_per_task_are_bounded(
    spark, history_dir, monkeypatch, query
):
    def capture_max_partition_size(aggregates_df, transaction_count):
        raise TaskCountCaptured(get_max_partition_size(aggregates_df))

    monkeypatch.setattr(features, "TRANSACTIONS_PER_SUM", 2 * ROWS_PER_TASK)
    monkeypatch.setattr(features, "by_customer", capture_max_partition_size)
    with pytest.raises(TaskCountCaptured) as exc_info:
        query(spark, history_dir)
    assert exc_info.value.args[0] <= 3 * ROWS_PER_TASK


def is_aggregated_before_shuffle(df: DataFrame, capsys) -> bool:
    df.explain()
    return "Aggregate" in capsys.readouterr().out.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        training.fit_point_models,
        training.prepare_training,
        scoring.backtest_deployed_models,
        training.fit_quantile_models,
        feature_plans.training_table,
        training.forecast_next_month,
        training.rolling_retrain_backtest,
        training.select_flow_features,
    ],
)
def test_large_row_group_is_repartitioned_before_aggregation(
    spark, one_row_group_dir, monkeypatch, configure, capsys, query
):
    def capture_aggregates(aggregates_df, transaction_count):
        raise TaskCountCaptured(aggregates_df)

    configure("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(features, "TRANSACTIONS_PER_SUM", 2 * ROWS_PER_TASK)
    monkeypatch.setattr(features, "by_customer", capture_aggregates)
    with pytest.raises(TaskCountCaptured) as exc_info:
        query(spark, one_row_group_dir)
    (aggregates_df,) = exc_info.value.args
    assert not is_aggregated_before_shuffle(aggregates_df, capsys)
    assert get_max_partition_size(aggregates_df) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize(("last_of_first_part", "in_place"), [(0, True), (300, False)])
def test_repartitions_only_when_a_partition_is_too_large(
    spark, history_dir, monkeypatch, configure, capsys, last_of_first_part, in_place
):
    configure("spark.sql.shuffle.partitions", "200")
    warehouse = Warehouse(spark, history_dir)
    lookups = warehouse.dictionaries.vocabulary, warehouse.directions
    expected = features.training_table(warehouse.transactions, *lookups).toArrow()
    partition_key = F.greatest("user_id", F.lit(last_of_first_part))
    transactions_df = checkpoint(warehouse.transactions.repartition(40, partition_key))
    monkeypatch.setattr(features, "TRANSACTIONS_PER_SUM", 2 * ROWS_PER_TASK)
    aggregates_df = features.category_cells(transactions_df, ["user_id"], len(BOOKINGS))
    assert is_aggregated_before_shuffle(aggregates_df, capsys) == in_place
    assert_same_rows(features.training_table(transactions_df, *lookups), expected)


def test_preparation_sizes_all_tasks_in_one_pass(
    spark, history_dir, monkeypatch, tmp_path
):
    warehouse = Warehouse(spark, history_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    rows = [
        *BOOKINGS[:40],
        BOOKINGS[0],
        make_booking(user=None),
        make_booking(on=None),
        make_booking(code=None),
    ]
    history_df = (
        spark.sparkContext.parallelize(rows, 2)
        .map(count_row)
        .toDF(warehouse.transactions.schema)
    )
    monkeypatch.setattr(features, "TRANSACTIONS_PER_SUM", len(rows) // 2)
    assert (
        prepare_training(history_df, warehouse.dictionaries, str(tmp_path)).count()
        == 20
    )
    assert rows_read.value == 2 * len(rows)


def test_count_by_partition_includes_null_keys_and_duplicates(spark):
    df = transactions(
        spark, [make_booking(user=None, on=None), make_booking(), make_booking()]
    ).coalesce(1)
    assert count_by_partition(df) == (3, 3)
    assert count_by_partition(df.limit(0)) == (0, 0)
    assert count_by_partition(spark.range(0, 7, numPartitions=2)) == (7, 4)


@pytest.mark.parametrize(
    "query",
    [
        training.fit_point_models,
        training.fit_quantile_models,
        training.forecast_next_month,
        training.prepare_training,
        training.rolling_retrain_backtest,
        training.select_flow_features,
        feature_plans.training_table,
        scoring.backtest_deployed_models,
    ],
)
def test_task_size_stays_bounded_with_coalesced_shuffle_partitions(
    spark, history_dir, monkeypatch, configure, query
):
    def capture_max_partition_size(aggregates_df, transaction_count):
        raise TaskCountCaptured(get_max_partition_size(aggregates_df))

    configure("spark.sql.shuffle.partitions", "200")
    configure("spark.sql.files.openCostInBytes", "1")
    rows_per_core = len(BOOKINGS) // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(parquet_tables, "ROWS_PER_SCAN", ROWS_PER_TASK)
    monkeypatch.setattr(features, "TRANSACTIONS_PER_SUM", 2 * ROWS_PER_TASK)
    monkeypatch.setattr(features, "TRANSACTIONS_PER_MERGE", rows_per_core // 2)
    monkeypatch.setattr(features, "by_customer", capture_max_partition_size)
    with pytest.raises(TaskCountCaptured) as exc_info:
        query(spark, history_dir)
    assert exc_info.value.args[0] <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
def test_task_estimate_is_capped_at_core_count_only_with_aqe_coalescing(
    spark, configure, switch
):
    num_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", "1")
    assert estimate_post_shuffle_tasks(spark) == 1
    configure("spark.sql.shuffle.partitions", str(10 * num_cores))
    assert estimate_post_shuffle_tasks(spark) == num_cores
    configure(f"spark.sql.adaptive.{switch}", "false")
    assert estimate_post_shuffle_tasks(spark) == 10 * num_cores


def test_large_input_with_null_user_ids_yields_no_features(
    spark, history_dir, monkeypatch
):
    monkeypatch.setattr(features, "TRANSACTIONS_PER_SUM", len(BOOKINGS) // 4)
    warehouse = Warehouse(spark, history_dir)
    transactions_df = checkpoint(
        warehouse.transactions.withColumn("user_id", F.lit(None).cast("bigint"))
    )
    assert features.build_user_features(
        transactions_df, warehouse.dictionaries.vocabulary
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        feature_plans.user_features,
        feature_plans.build_training_table,
        feature_plans.scoring_features,
    ],
)
def test_partial_aggregation_yields_same_features(
    spark, awkward_dir, monkeypatch, query
):
    expected = query(spark, awkward_dir).toArrow()
    original_category_cells = features.category_cells

    def compute_partial_aggregates(df, keys, transaction_count):
        return original_category_cells(
            df.repartition(3), keys, 9 * features.TRANSACTIONS_PER_SUM
        )

    monkeypatch.setattr(features, "category_cells", compute_partial_aggregates)
    assert_same_rows(query(spark, awkward_dir), expected)


def test_skewed_key_is_aggregated_across_multiple_tasks(spark):
    df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "1L AS user_id",
        "'pos' AS transaction_type",
        "1 AS mcc_group",
        f"2.50 AS {AMOUNT_COLUMN}",
    )
    # Checkpoint first; otherwise Spark optimizes away the constant keys and adds another shuffle.
    df = checkpoint(df)
    partial_sums_df = features.category_cells(
        df, ["user_id"], 16 * features.TRANSACTIONS_PER_SUM
    )
    assert [
        (row.row_count, row[AMOUNT_COLUMN]) for row in partial_sums_df.collect()
    ] == [(100, 250)] * 16
    assert get_max_partition_size(partial_sums_df) <= 8


def test_customers_scored_per_task_are_bounded(spark, history_dir, monkeypatch):
    warehouse = Warehouse(spark, history_dir)
    assets = scoring.load_deployed_assets(warehouse)
    expected = score_transactions(warehouse.transactions, assets).toArrow()
    monkeypatch.setattr(features, "TRANSACTIONS_PER_TASK", ROWS_PER_TASK)
    partitioned_df = score_transactions(warehouse.transactions, assets)
    assert get_max_partition_size(partitioned_df) <= ROWS_PER_TASK
    assert_same_rows(partitioned_df, expected)
