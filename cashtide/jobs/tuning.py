"""Hyperparameter tuning with out-of-time validation."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date
from functools import reduce
from itertools import product
from posixpath import join

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashtide.execution import checkpoint
from cashtide.functions import metrics
from cashtide.functions.months import in_month
from cashtide.jobs.preparation import prepare_training
from cashtide.jobs.training import all_feature_columns, training_rows_before
from cashtide.models.scoring import FlowModel, Models, predict_flows
from cashtide.models.training import (
    QUANTILE_LEVELS,
    ForestSettings,
    fit_variants,
    repartition_deterministically,
)
from cashtide.operators.evaluation import CASE_ESTIMATES, to_cases
from cashtide.operators.history import returning_user_lookup
from cashtide.operators.rows import union_all
from cashtide.operators.small_tables import collect_bounded, create_local_relation
from cashtide.schema import ESTIMATE_TYPES, FLOWS, TOTAL_COLUMNS
from cashtide.sources.csv_tables import export_table
from cashtide.sources.dictionaries import Dictionaries
from cashtide.sources.model_folder import ModelFolder, ScoringAssets

CANDIDATES = (
    ForestSettings(max_depth=5),
    ForestSettings(max_depth=8),
    ForestSettings(stages=2, trees_per_stage=4, max_depth=6),
)

_TRIAL_KEYS = ["flow", "estimate", "trial"]
_TRIAL_COLUMNS = (
    "flow string, estimate string, trial int, stages int, trees_per_stage int, max_depth int, "
    "min_leaf_rows int, feature_share double, seed int"
)


def tune_models(
    df: DataFrame,
    validation_months: Sequence[date],
    model_folder: str,
    candidates: Sequence[ForestSettings] = CANDIDATES,
    dictionaries: Dictionaries | None = None,
    trials_folder: str | None = None,
) -> DataFrame:
    """Fit each candidate on the data before the validation months, and return the trial results.

    A trial's ``loss`` is the mean pinball loss for one flow and estimate type over the validation
    months. The best candidates, marked ``is_best``, are refitted on the full table and saved to
    the model folder with the history lookup. Pass ``dictionaries`` to make the folder ready for
    scoring. The results are written as CSV, by default to ``trials/`` in the model folder.
    """
    spark, df = df.sparkSession, checkpoint(df)
    train_df = training_rows_before(df, min(validation_months))
    validation_df = df.filter(
        reduce(
            operator.or_, (in_month("month_year", month) for month in validation_months)
        )
    )
    fitted_models = fit_variants(
        train_df, all_feature_columns(df), list(product(FLOWS, candidates))
    )

    def predict_trial(trial: int) -> DataFrame:
        models = {flow: fitted_models[flow, candidates[trial]] for flow in FLOWS}
        return predict_flows(validation_df, models, TOTAL_COLUMNS).withColumn(
            "trial", F.lit(trial)
        )

    cases = to_cases(
        union_all(predict_trial(trial) for trial in range(len(candidates)))
    )
    trials = _rank_trials(cases, candidates)
    trials = export_table(trials, trials_folder or join(model_folder, "trials"))
    models = _refit_best_models(repartition_deterministically(df), trials, candidates)
    ModelFolder(spark, model_folder).save_parts(
        dictionaries, returning_user_lookup(df), models
    )
    return trials


def release_models(
    transactions: DataFrame,
    dictionaries: Dictionaries,
    model_folder: str,
    work_folder: str,
    candidates: Sequence[ForestSettings] = CANDIDATES,
) -> ScoringAssets:
    """Build a deployable model folder from the transaction history and return its reloaded assets.

    The models use exactly the columns of the pruned training table, with hyperparameters validated
    on its latest month. That table and ``trials/`` are written to the work folder. The model
    folder is only updated in the last step, atomically.
    """
    df = prepare_training(transactions, dictionaries, work_folder)
    latest_month = df.agg(F.max("month_year").cast("string")).first()[0]
    validation_months = [date.fromisoformat(latest_month) if latest_month else date.min]
    tune_models(
        df,
        validation_months,
        model_folder,
        candidates,
        dictionaries,
        join(work_folder, "trials"),
    )
    return ModelFolder(df.sparkSession, model_folder).load()


def _rank_trials(cases: DataFrame, candidates: Sequence[ForestSettings]) -> DataFrame:
    losses = (
        cases.groupBy("flow", "trial")
        .agg(
            F.count("*").alias("validation_rows"),
            *(
                metrics.pinball_loss(CASE_ESTIMATES[e], QUANTILE_LEVELS[e]).alias(e)
                for e in ESTIMATE_TYPES
            ),
        )
        .unpivot(
            ["flow", "trial", "validation_rows"], ESTIMATE_TYPES, "estimate", "loss"
        )
    )
    trial_grid = [
        (flow.name, estimate, trial, *astuple(settings))
        for flow in FLOWS
        for estimate in ESTIMATE_TYPES
        for trial, settings in enumerate(candidates)
    ]
    rank_window = Window.partitionBy("flow", "estimate").orderBy(
        F.asc_nulls_last("loss"), "trial"
    )
    return (
        create_local_relation(cases.sparkSession, trial_grid, _TRIAL_COLUMNS)
        .join(losses, _TRIAL_KEYS, "left")
        .fillna({"validation_rows": 0})
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def _refit_best_models(
    df: DataFrame, trials: DataFrame, candidates: Sequence[ForestSettings]
) -> Models:
    best_trials = collect_bounded(
        trials.filter("is_best"), "best trials", len(FLOWS) * len(ESTIMATE_TYPES)
    )
    flows_by_name = {flow.name: flow for flow in FLOWS}
    best_variants = {
        (row.flow, row.estimate): (flows_by_name[row.flow], candidates[row.trial])
        for row in best_trials
    }
    feature_columns = all_feature_columns(df)
    fitted_models = fit_variants(df, feature_columns, best_variants.values())
    return {
        flow: FlowModel(
            feature_columns[flow],
            {
                e: fitted_models[best_variants[flow.name, e]].ensembles[e]
                for e in ESTIMATE_TYPES
            },
        )
        for flow in FLOWS
    }
