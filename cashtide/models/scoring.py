"""Score a feature table with the flow models, without a join or a shuffle.

Trees are evaluated on Arrow batches on the executors. As ``CASE`` expressions, a few hundred trees
would exceed the JVM method size limit and take Spark longer to plan than to execute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashtide.models import trees
from cashtide.models.trees import Ensemble
from cashtide.operators.inputs import (
    get_feature_columns,
    input_column_names,
    require_features,
    select_inputs,
)
from cashtide.schema import Flow

# Pickle the trees module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(trees)

BatchFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class FlowModel:
    """A flow's ensembles keyed by estimate name, and the features they reference by position."""

    features: list[str]
    ensembles: dict[str, Ensemble]


Models = Mapping[Flow, FlowModel]


def model_features(models: Models) -> list[str]:
    """Return the distinct feature names used by the models."""
    return list(
        dict.fromkeys(name for model in models.values() for name in model.features)
    )


def model_inputs(
    df: DataFrame, models: Models, keep_cols: Sequence[str]
) -> tuple[DataFrame, dict[Flow, Column]]:
    """Return ``df`` projected to ``keep_cols`` and the features, and a feature array per flow.

    Raises ``MissingFeaturesError`` if a feature is missing. Key and total columns do not count as
    features.
    """
    features = model_features(models)
    require_features(features, get_feature_columns(df))
    column_by_feature = dict(
        zip(features, input_column_names(len(features)), strict=True)
    )
    feature_arrays = {
        flow: feature_array([column_by_feature[name] for name in model.features])
        for flow, model in models.items()
    }
    return select_inputs(df, features, keep_cols), feature_arrays


def feature_array(input_cols: Sequence[str]) -> Column:
    """Combine columns produced by ``select_inputs`` into an array of doubles."""
    return F.expr(f"CAST(array({', '.join(input_cols)}) AS ARRAY<DOUBLE>)")


def apply_to_batches(batch_fn: BatchFunction, features: Column) -> Column:
    """Apply a matrix-to-matrix function to each batch of features and return an array column."""

    @F.arrow_udf("array<double>")
    def process_batch(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False)
        result = batch_fn(np.asfortranarray(values.reshape(len(rows), -1)))
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return process_batch(features)


def ensemble_estimates(ensembles: Sequence[Ensemble], features: Column) -> Column:
    """Return an array column with one prediction per ensemble, all from the same features."""
    return apply_to_batches(
        lambda batch: np.column_stack(
            [ensemble.predict(batch) for ensemble in ensembles]
        ),
        features,
    )


def predict_flows(
    df: DataFrame,
    models: Models,
    keep_cols: Sequence[str] = ("user_id", "is_new_customer"),
) -> DataFrame:
    """Return ``keep_cols`` and one prediction column per flow and estimate.

    Predictions are raw: missing features are not imputed, negative values are not clipped, and
    crossed bounds are not corrected.
    """
    inputs, feature_arrays = model_inputs(df, models, keep_cols)
    scored = inputs.withColumns(
        {
            flow.name: ensemble_estimates(
                list(model.ensembles.values()), feature_arrays[flow]
            )
            for flow, model in models.items()
        }
    )
    return scored.selectExpr(
        *keep_cols,
        *(
            f"{flow.name}[{position}] AS {flow.prediction(estimate)}"
            for flow, model in models.items()
            for position, estimate in enumerate(model.ensembles)
        ),
    )
