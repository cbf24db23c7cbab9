"""Trained models outperform constant baselines on holdout months, without data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cashtide.jobs import backtesting, tuning
from cashtide.jobs import training as jobs
from cashtide.models import training as forests
from cashtide.models.scoring import predict_flows
from cashtide.models.training import (
    QUANTILE_LEVELS,
    ForestSettings,
    fit_models,
    repartition_deterministically,
)
from cashtide.plans import (
    evaluation_sql,
    flows_sql,
    scoring_sql,
    selection_sql,
    training,
)
from cashtide.schema import FLOWS, INFLOW, PREDICTION_COLUMNS, TOTAL_COLUMNS
from cashtide.sources.model_folder import ModelFolder
from tests.support import assert_same_rows, read_csv_rows, day, run_duckdb_query

MARCH = day("2016-03")
JUNE = day("2016-06")
JULY = day("2016-07")
FAST_FOREST_SETTINGS = ForestSettings(trees_per_stage=2, max_depth=3)


def load_monthly_totals(folder: str) -> pd.DataFrame:
    """Return the actual monthly totals, indexed by month and customer."""
    totals_pdf = run_duckdb_query(folder, flows_sql.MONTHLY_TARGETS).to_pandas()
    return totals_pdf.set_index(["month_year", "user_id"]).sort_index().astype(float)


@pytest.fixture(scope="module")
def totals(medium_dir) -> pd.DataFrame:
    return load_monthly_totals(medium_dir)


@pytest.fixture(scope="module")
def toy(spark):
    """Four months of synthetic totals that scale with ``size``, spike when it is null, and ignore ``noise``."""
    total_expr = (
        "CAST(coalesce(size, 30) * (50 + pmod(hash(id), 101)) AS DECIMAL(28, 2))"
    )
    return (
        spark.range(4000)
        .selectExpr("*", "nullif(pmod(hash(id, 1), 10), 0) AS size")
        .selectExpr(
            *("id DIV 4 AS user_id", "make_date(2016, 1 + id % 4, 1) AS month_year"),
            *("size", "pmod(hash(id, 2), 7) AS noise", "false AS is_new_customer"),
            *(f"{total_expr} AS {name}" for name in TOTAL_COLUMNS),
        )
    )


def filter_before_month(totals: pd.DataFrame, month) -> pd.DataFrame:
    return totals[totals.index.get_level_values("month_year") < month]


def split_by_flow(predictions_df) -> dict:
    pdf = (
        predictions_df.toPandas()
        .astype({"target": float})
        .set_index("user_id")
        .sort_index()
    )
    return {flow: pdf[pdf.flow == flow.name] for flow in FLOWS}


def compute_relative_mae(
    target: pd.Series, pred: pd.Series, training_totals: pd.Series
) -> float:
    assert np.isfinite(pred).all()
    return (target - pred).abs().mean() / (
        target - training_totals.median()
    ).abs().mean()


def compute_pinball_loss(target: pd.Series, pred, level: float) -> float:
    return np.maximum(level * (target - pred), (level - 1) * (target - pred)).sum()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_point_models_halve_median_baseline_mae(spark, request, tables):
    folder = request.getfixturevalue(tables)
    totals = load_monthly_totals(folder)
    for flow, predictions in split_by_flow(
        training.fit_point_models(spark, folder)
    ).items():
        assert predictions.target.equals(totals.loc[JULY][flow.total])
        assert (
            compute_relative_mae(
                predictions.target,
                predictions.pred,
                filter_before_month(totals, JULY)[flow.total],
            )
            <= 0.5
        )


def test_prediction_intervals_meet_coverage_and_beat_constant_baseline(
    spark, medium_dir, totals
):
    for flow, predictions in split_by_flow(
        training.fit_quantile_models(spark, medium_dir)
    ).items():
        target, training_totals = (
            predictions.target,
            filter_before_month(totals, JULY)[flow.total],
        )
        assert (target < predictions.pred_lo).mean() <= 0.1 and (
            target > predictions.pred_hi
        ).mean() <= 0.1
        loss = compute_pinball_loss(
            target, predictions.pred_lo, 0.05
        ) + compute_pinball_loss(target, predictions.pred_hi, 0.95)
        assert loss <= 0.6 * sum(
            compute_pinball_loss(target, training_totals.quantile(q), q)
            for q in (0.05, 0.95)
        )


def test_models_with_at_most_ten_features_beat_median_baseline(
    spark, medium_dir, totals
):
    for flow, predictions in split_by_flow(
        training.select_flow_features(spark, medium_dir)
    ).items():
        (names,) = set(map(tuple, predictions.feature_names))
        assert 1 <= len(names) <= 10 and list(names) == sorted(
            set(names) - set(TOTAL_COLUMNS)
        )
        assert (
            compute_relative_mae(
                predictions.target,
                predictions.pred,
                filter_before_month(totals, JULY)[flow.total],
            )
            <= 0.55
        )


def test_monthly_retraining_maintains_accuracy(spark, medium_dir, totals):
    for flow, flow_predictions in split_by_flow(
        training.rolling_retrain_backtest(spark, medium_dir)
    ).items():
        assert flow_predictions.month_year.nunique() == 3
        for month, predictions in flow_predictions.groupby("month_year"):
            training_totals = filter_before_month(totals, month)[flow.total]
            assert set(predictions.training_rows) == {len(training_totals)}
            assert predictions.target.equals(totals.loc[month][flow.total])
            assert (
                compute_relative_mae(
                    predictions.target, predictions.pred, training_totals
                )
                <= 0.5
            )


def test_next_month_forecasts_beat_median_baseline(spark, medium_dir, totals):
    next_month_keys = [
        ((month + pd.DateOffset(months=1)).date(), user_id)
        for month, user_id in totals.index
    ]
    labels = totals.reindex(next_month_keys, fill_value=0.0).set_axis(totals.index)
    for flow, predictions in split_by_flow(
        training.forecast_next_month(spark, medium_dir)
    ).items():
        assert predictions.target.equals(labels.loc[JUNE][flow.total])
        assert (
            compute_relative_mae(
                predictions.target,
                predictions.pred,
                filter_before_month(labels, JUNE)[flow.total],
            )
            <= 0.7
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [training.train_flow_models, training.release_tuned_models]
)
def test_trained_models_score_inbox_files(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    scored = query(spark, folder).toArrow()
    totals = load_monthly_totals(folder)
    if query is training.release_tuned_models:
        pruned = run_duckdb_query(folder, selection_sql.PRUNED_COLUMN_TOTALS)
        assert set(scored["feature_count"].to_pylist()) == {
            pruned.num_rows - len(TOTAL_COLUMNS)
        }
    exact_match_columns = ["user_id", "is_new_customer", *TOTAL_COLUMNS]
    expected = run_duckdb_query(folder, scoring_sql.INBOX_SCORING_TABLE)
    assert_same_rows(
        scored.select(exact_match_columns), expected.select(exact_match_columns)
    )
    scored_pdf = (
        scored.select([*PREDICTION_COLUMNS, *TOTAL_COLUMNS]).to_pandas().astype(float)
    )
    for flow in FLOWS:
        target = scored_pdf[flow.total]
        point, lo, hi = (
            scored_pdf[flow.prediction(name)] for name in ("point", "lo", "hi")
        )
        assert compute_relative_mae(target, point, totals[flow.total]) <= 0.5
        assert 0.8 <= target.between(lo, hi).mean() <= 0.98


def test_retrained_model_mae_is_comparable_to_deployed(spark, medium_dir):
    report = training.challenge_deployed_models(spark, medium_dir).toPandas()
    report = report.set_index(["models", "flow", "segment"]).sort_index()
    deployed = report.loc["deployed"]
    retrained = report.loc["retrained"]
    july_subquery = f"""(
        FROM ({scoring_sql.PREDICT_FLOWS}) JOIN ({flows_sql.MONTHLY_TARGETS}) USING (user_id)
        WHERE month_year = '{JULY}')"""
    expected = run_duckdb_query(
        medium_dir, evaluation_sql.accuracy_metrics_sql(july_subquery, "flow, segment")
    )
    assert_same_rows(deployed.reset_index().itertuples(index=False), expected)
    assert retrained.n.equals(deployed.n) and (retrained.mae < 1.5 * deployed.mae).all()


def test_outlier_account_is_predicted_without_inflating_others(spark, toy):
    outlier_df = spark.range(11).selectExpr(
        "-1L",
        "make_date(2015, 1 + id, 1)",
        "500",
        "0",
        "false",
        "1000000 + id",
        "1000000 + id",
    )
    training_df = repartition_deterministically(toy.union(outlier_df))
    scored_df = predict_flows(
        training_df, fit_models(training_df, {INFLOW: ["size"]}, ["point"]), ["user_id"]
    )
    assert scored_df.where("user_id = -1").first().in_flow_sum_pred == pytest.approx(
        1e6, rel=0.2
    )
    assert scored_df.where("user_id >= 0 AND in_flow_sum_pred > 5000").isEmpty()


@pytest.mark.parametrize("stages", [1, 2])
def test_predictions_match_conditional_quantiles_including_null_features(toy, stages):
    settings = ForestSettings(stages, trees_per_stage=3, max_depth=4)
    models = fit_models(
        repartition_deterministically(toy), {INFLOW: ["size"]}, settings=settings
    )
    for row in predict_flows(toy, models, ["size"]).distinct().collect():
        for estimate, level in QUANTILE_LEVELS.items():
            expected = (row.size or 30) * (50 + 100 * level)
            assert row[INFLOW.prediction(estimate)] == pytest.approx(expected, rel=0.15)


def test_models_are_independent_of_holdout_data_and_partitioning(
    spark, toy, tmp_path, configure
):
    is_holdout = F.col("month_year") >= F.lit(MARCH)
    perturbed_df = toy.where(~is_holdout | (F.col("user_id") < 500)).withColumns(
        {
            name: F.when(is_holdout, 9999).otherwise(F.col(name))
            for name in ("size", *TOTAL_COLUMNS)
        }
    )
    fitted_models = []
    for num_partitions, df in (("8", toy), ("5", perturbed_df.repartition(3))):
        configure("spark.sql.shuffle.partitions", num_partitions)
        folder = str(tmp_path / num_partitions)
        jobs.fit_and_predict_holdout(df, MARCH, ["lo", "hi"], folder, max_features=1)
        fitted_models.append(ModelFolder(spark, folder).load_models(["lo", "hi"]))
    assert fitted_models[0] == fitted_models[1]
    assert fitted_models[0][INFLOW].features == ["size"]
    assert [
        ensemble.level for ensemble in fitted_models[0][INFLOW].ensembles.values()
    ] == [0.05, 0.95]


def test_forecast_does_not_leak_future_data(toy):
    full_df = jobs.forecast_next_month(toy, MARCH)
    truncated_df = jobs.forecast_next_month(
        toy.where(F.col("month_year") <= F.lit(MARCH)), MARCH
    )
    assert_same_rows(full_df.drop("target"), truncated_df.drop("target"))
    assert truncated_df.where("target != 0").isEmpty()


def test_model_save_load_round_trip(spark, toy, tmp_path):
    models = fit_models(
        repartition_deterministically(toy),
        jobs.all_feature_columns(toy),
        settings=FAST_FOREST_SETTINGS,
    )
    folder = ModelFolder(spark, str(tmp_path))
    folder.save_parts(models=models)
    assert folder.load_models() == models


def test_backtest_without_training_data_predicts_zero_and_writes_report(toy, tmp_path):
    predictions_df = backtesting.backtest_retraining(
        toy, [day("2016-01")], str(tmp_path)
    )
    assert_same_rows(
        predictions_df.select("training_rows", "pred").distinct(), [(0, 0.0)]
    )
    report = read_csv_rows(tmp_path / "accuracy")
    assert sorted(row["flow"] for row in report) == ["inflow", "outflow"]
    assert all(row["rmse"] and row["r2"] and row["mae"] for row in report)


def test_tuning_saves_models_with_lowest_loss_settings(spark, toy, tmp_path):
    candidates = [ForestSettings(trees_per_stage=1, max_depth=0), FAST_FOREST_SETTINGS]
    trials = tuning.tune_models(
        toy, [MARCH, day("2016-04")], str(tmp_path), candidates
    ).collect()
    assert len(trials) == len(read_csv_rows(tmp_path / "trials")) == 12
    assert {row.validation_rows for row in trials} == {2000}
    assert all(row.is_best == (row.trial == 1) for row in trials)
    saved_models = ModelFolder(spark, str(tmp_path)).load_models()
    assert saved_models == fit_models(
        repartition_deterministically(toy),
        jobs.all_feature_columns(toy),
        settings=FAST_FOREST_SETTINGS,
    )


def test_candidates_differing_only_in_depth_share_one_forest(
    toy, tmp_path, monkeypatch
):
    original_grow_forest = forests._grow_forest
    depths = []

    def grow_forest_spy(df, settings):
        depths.append(settings.max_depth)
        return original_grow_forest(df, settings)

    monkeypatch.setattr(forests, "_grow_forest", grow_forest_spy)
    candidates = [ForestSettings(1, 2, depth) for depth in (0, 1, 3)]
    assert tuning.tune_models(toy, [MARCH], str(tmp_path), candidates).count() == 18
    assert depths[:2] == [3, 3] and len(depths) == 4


def test_truncated_deep_forest_equals_shallow_forest(spark, small_dir):
    training_df = repartition_deterministically(
        training.build_training_table(spark, small_dir)
    )
    feature_columns = {INFLOW: jobs.all_feature_columns(training_df)[INFLOW]}
    variants = [(INFLOW, ForestSettings(max_depth=depth)) for depth in (0, 5, 8)]
    variant_models = forests.fit_variants(training_df, feature_columns, variants)
    for flow, settings in variants:
        assert (
            variant_models[flow, settings]
            == fit_models(training_df, feature_columns, settings=settings)[flow]
        )


def test_fits_that_saturate_cores_run_sequentially(spark, toy, monkeypatch):
    original_grow_forest = forests._grow_forest
    events = []

    def grow_forest_spy(df, settings):
        events.append("start")
        forest = original_grow_forest(df, settings)
        events.append("end")
        return forest

    monkeypatch.setattr(forests, "_grow_forest", grow_forest_spy)
    monkeypatch.setattr(forests, "TASKS_PER_CORE", 1)
    training_df = repartition_deterministically(
        toy, spark.sparkContext.defaultParallelism
    )
    fit_models(
        training_df, jobs.all_feature_columns(toy), settings=ForestSettings(1, 1, 2)
    )
    assert events == ["start", "end"] * len(FLOWS)


def test_tuned_settings_beat_constant_baseline(spark, medium_dir, totals):
    trials = training.tune_flow_models(spark, medium_dir).toPandas()
    training_totals = filter_before_month(totals, JUNE)
    validation_totals = totals.loc[[JUNE, JULY]]
    for flow in FLOWS:
        for estimate, level in QUANTILE_LEVELS.items():
            candidates = trials[
                (trials.flow == flow.name) & (trials.estimate == estimate)
            ]
            baseline_loss = compute_pinball_loss(
                validation_totals[flow.total],
                training_totals[flow.total].quantile(level),
                level,
            )
            assert list(candidates.loss[candidates.is_best]) == [candidates.loss.min()]
            assert candidates.loss.min() < 0.6 * baseline_loss / len(validation_totals)


def test_edge_case_rows_get_finite_predictions(spark, awkward_dir):
    scored_pdf = (
        training.train_flow_models(spark, awkward_dir)
        .select(*PREDICTION_COLUMNS)
        .toPandas()
    )
    assert len(scored_pdf) and np.isfinite(scored_pdf).all(axis=None)
