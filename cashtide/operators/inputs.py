"""Select features from a wide table as numeric inputs for models and statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cashtide.schema import TOTAL_COLUMNS, USER_MONTH_KEYS


class MissingFeaturesError(ValueError):
    """Raised when a model requires features that are not built."""


def require_features(required: Iterable[str], available: Iterable[str]) -> None:
    """Raise ``MissingFeaturesError`` listing any required features that are not available."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingFeaturesError(f"features that are not built: {', '.join(missing)}")


def get_value_columns(df: DataFrame) -> list[str]:
    """Return the non-key columns of a feature or training table, in order."""
    return [name for name in df.columns if name not in USER_MONTH_KEYS]


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the columns usable as model inputs: all except keys and totals."""
    return [name for name in get_value_columns(df) if name not in TOTAL_COLUMNS]


def input_column_names(num_features: int) -> list[str]:
    """Return the positional column names that ``select_inputs`` assigns to features."""
    return [f"x{position}" for position in range(num_features)]


def select_inputs(
    df: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols``, then the features in the given order as doubles ``x0``, ``x1``...

    Feature names contain dictionary codes, which may include any character or differ only in case,
    so they are matched exactly here and referenced by position downstream.
    """
    require_features(features, df.columns)
    aliases = {name: f"c{position}" for position, name in enumerate(df.columns)}
    return (
        df.toDF(*aliases.values())
        .selectExpr(
            *(aliases[name] for name in passthrough_cols),
            *(f"double({aliases[name]})" for name in features),
        )
        .toDF(*passthrough_cols, *input_column_names(len(features)))
    )
