"""Versioned storage for the artifacts needed to score transactions.

Each save writes a new version and publishes it with a single commit marker. An interrupted save
leaves the published state unchanged, and jobs that already loaded it are unaffected. Layout::

    dictionaries.json             both dictionaries, with code order preserved
    returning_user_lookup/        Parquet, one row per known customer
    inflow/features.json          the flow's features, in model input order
    inflow/{point,lo,hi}.json     each model's quantile level and trees
    outflow/...
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cashtide.models.scoring import FlowModel, Models, model_features
from cashtide.models.trees import Ensemble, Tree
from cashtide.operators.inputs import require_features
from cashtide.operators.small_tables import create_local_relation
from cashtide.schema import ESTIMATE_TYPES, FLOWS, Flow
from cashtide.sources import filesystem
from cashtide.sources.commits import CommitLog
from cashtide.sources.dictionaries import Dictionaries

_LOOKUP_NAME = "returning_user_lookup"


@dataclass(frozen=True)
class ScoringAssets:
    """All artifacts in a model folder, validated for compatibility."""

    dictionaries: Dictionaries
    lookup: DataFrame
    models: Models

    def __post_init__(self) -> None:
        require_features(
            model_features(self.models), self.dictionaries.vocabulary.model_inputs
        )

    def describe(self) -> DataFrame:
        """Summarize the assets: code and feature positions, tree counts and lookup row count."""
        dictionaries = {
            "type": self.dictionaries.directions,
            "mcc_group": self.dictionaries.mcc_groups,
        }
        entries = [
            (asset, str(code), detail, position)
            for asset, dictionary in dictionaries.items()
            for position, (code, detail) in enumerate(dictionary.items())
        ]
        for flow, model in self.models.items():
            for position, name in enumerate(model.features):
                entries.append((f"{flow.name}_features", name, None, position))
            for estimate, ensemble in model.ensembles.items():
                entries.append(
                    ("model", f"{flow.name}_{estimate}", None, len(ensemble.trees))
                )
        schema = "asset string, entry string, detail string, number bigint"
        user_count_df = self.lookup.selectExpr(
            "'lookup'", "'returning_users'", "NULL", "count(*)"
        )
        return create_local_relation(self.lookup.sparkSession, entries, schema).union(
            user_count_df
        )


@dataclass(frozen=True)
class ModelFolder:
    """Saves and loads model artifacts; a missing artifact raises ``FileNotFoundError``.

    Each artifact is loaded from the latest version that contains it.
    """

    spark: SparkSession
    path: str

    def save(self, assets: ScoringAssets) -> None:
        """Atomically replace all artifacts."""
        self.save_parts(assets.dictionaries, assets.lookup, assets.models)

    def save_parts(
        self,
        dictionaries: Dictionaries | None = None,
        lookup: DataFrame | None = None,
        models: Models | None = None,
    ) -> None:
        """Replace the given parts at once. Models fitted on no rows never replace others."""
        log = CommitLog(self.spark, self.path)
        if (
            models is not None
            and not _all_models_fitted(models)
            and self._version(log, "models")
        ):
            raise ValueError(
                f"models fitted on no rows may not replace those in {self.path}"
            )
        artifacts = {"dictionaries": dictionaries, "lookup": lookup, "models": models}
        label = ".".join(
            name for name, artifact in artifacts.items() if artifact is not None
        )
        with log.commit("version", label) as commit:
            version_path = commit.path_in(self.path)
            if lookup is not None:
                lookup_df = lookup.select("user_id", *(flow.history for flow in FLOWS))
                lookup_df.write.parquet(posixpath.join(version_path, _LOOKUP_NAME))
                self._write(
                    lookup_df.schema.toDDL(), version_path, "lookup_columns.json"
                )
            if dictionaries is not None:
                # Serialize as lists of pairs to preserve the order and type of the codes.
                pairs = {
                    name: list(codes.items())
                    for name, codes in vars(dictionaries).items()
                }
                self._write(pairs, version_path, "dictionaries.json")
            for flow, model in (models or {}).items():
                self._write(model.features, version_path, flow.name, "features.json")
                for estimate, ensemble in model.ensembles.items():
                    content = {
                        "level": ensemble.level,
                        "trees": list(map(vars, ensemble.trees)),
                    }
                    self._write(content, version_path, flow.name, f"{estimate}.json")

    def load(self) -> ScoringAssets:
        """Load all artifacts, failing if a model needs a feature that cannot be built from them."""
        dictionaries_path, lookup_path, models_path = self._locate(
            "dictionaries", "lookup", "models"
        )
        return ScoringAssets(
            self._dictionaries(dictionaries_path),
            self._lookup(lookup_path),
            self._models(models_path, ESTIMATE_TYPES),
        )

    def load_dictionaries(self) -> Dictionaries:
        """Load both dictionaries."""
        return self._dictionaries(*self._locate("dictionaries"))

    def load_lookup(self) -> DataFrame:
        """Load the history lookup as a DataFrame, since it grows with the number of customers."""
        return self._lookup(*self._locate("lookup"))

    def load_models(
        self, estimates: Sequence[str] = ESTIMATE_TYPES
    ) -> dict[Flow, FlowModel]:
        """Load both flows' feature lists and their ensembles for the given estimates."""
        return self._models(*self._locate("models"), estimates)

    def _locate(self, *artifacts: str) -> list[str]:
        """Resolve each artifact's latest version path from a single commit log snapshot."""
        if not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no model folder at {self.path}")
        log = CommitLog(self.spark, self.path)
        version_paths = [self._version(log, artifact) for artifact in artifacts]
        if None in version_paths:
            raise FileNotFoundError(
                f"{self.path} holds no {artifacts[version_paths.index(None)]}"
            )
        return version_paths

    def _version(self, log: CommitLog, artifact: str) -> str | None:
        matches = (
            commit for commit in reversed(log) if artifact in commit.label.split(".")
        )
        return next((commit.path_in(self.path) for commit in matches), None)

    def _dictionaries(self, version_path: str) -> Dictionaries:
        pairs = self._read(version_path, "dictionaries.json")
        return Dictionaries(**{name: dict(entries) for name, entries in pairs.items()})

    def _lookup(self, version_path: str) -> DataFrame:
        path = posixpath.join(version_path, _LOOKUP_NAME)
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(path)
        return self.spark.read.schema(
            self._read(version_path, "lookup_columns.json")
        ).parquet(path)

    def _models(
        self, version_path: str, estimates: Sequence[str]
    ) -> dict[Flow, FlowModel]:
        def load_ensemble(flow: Flow, estimate: str) -> Ensemble:
            content = self._read(version_path, flow.name, f"{estimate}.json")
            return Ensemble(
                [Tree(**tree) for tree in content["trees"]], content["level"]
            )

        return {
            flow: FlowModel(
                self._read(version_path, flow.name, "features.json"),
                {estimate: load_ensemble(flow, estimate) for estimate in estimates},
            )
            for flow in FLOWS
        }

    def _write(self, content: Any, *segments: str) -> None:
        filesystem.write_json(self.spark, posixpath.join(*segments), content)

    def _read(self, *segments: str) -> Any:
        return filesystem.read_json(self.spark, posixpath.join(*segments))


def _all_models_fitted(models: Models) -> bool:
    return all(
        ensemble.trees
        for model in models.values()
        for ensemble in model.ensembles.values()
    )
