"""Test saving, loading and validating a model folder."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pytest

from cashtide.models.scoring import FlowModel
from cashtide.models.trees import Ensemble
from cashtide.operators.inputs import MissingFeaturesError
from cashtide.plans import features, scoring
from cashtide.schema import ESTIMATE_TYPES, FLOWS
from cashtide.sources.dictionaries import (
    MAX_DICTIONARY_LINES,
    load_dictionary,
    read_dictionaries,
)
from cashtide.sources.model_folder import ModelFolder
from tests.support import assert_same_rows
from tests.warehouses import write_warehouse


@pytest.fixture(scope="module")
def saved(spark, small, tmp_path_factory):
    path = tmp_path_factory.mktemp("model")
    ModelFolder(spark, str(path)).save(scoring.load_deployed_assets(small))
    return path


def test_round_trip_preserves_values_and_order(spark, small, saved):
    assets = scoring.load_deployed_assets(small)
    loaded = ModelFolder(spark, str(saved)).load()
    assert loaded.models == assets.models
    assert loaded.dictionaries == assets.dictionaries
    assert loaded.dictionaries.vocabulary == assets.dictionaries.vocabulary
    assert_same_rows(loaded.lookup, assets.lookup)


def test_load_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model folder"):
        ModelFolder(spark, str(tmp_path / "absent")).load()


@pytest.mark.parametrize("part", ["hi.json", "features.json", "returning_user_lookup"])
def test_load_raises_on_missing_artifact(spark, saved, tmp_path, part):
    incomplete_dir = shutil.copytree(
        saved, tmp_path / "copy", ignore=shutil.ignore_patterns(part)
    )
    with pytest.raises(FileNotFoundError, match=part):
        ModelFolder(spark, str(incomplete_dir)).load()


def test_load_raises_on_feature_missing_from_dictionaries(
    spark, small, saved, tmp_path
):
    folder = ModelFolder(spark, str(shutil.copytree(saved, tmp_path / "copy")))
    folder.save_parts(replace(small.dictionaries, directions={"pos": "Out"}))
    with pytest.raises(MissingFeaturesError, match="ttype_wag_count"):
        folder.load()


def test_empty_ensembles_do_not_overwrite_saved_models(spark, small, saved, tmp_path):
    folder = ModelFolder(spark, str(shutil.copytree(saved, tmp_path / "copy")))
    empty_model = FlowModel(
        ["is_new_customer"], dict.fromkeys(ESTIMATE_TYPES, Ensemble([]))
    )
    with pytest.raises(ValueError, match="fitted on no rows"):
        folder.save_parts(models=dict.fromkeys(FLOWS, empty_model))
    assert folder.load().models == small.models


def test_interrupted_save_is_atomic_and_retryable(
    spark, small, saved, tmp_path, stop_before_commit
):
    folder = ModelFolder(spark, str(shutil.copytree(saved, tmp_path / "copy")))
    old_assets = folder.load()
    models = {
        flow: replace(model, features=model.features[::-1])
        for flow, model in old_assets.models.items()
    }
    new_assets = replace(old_assets, lookup=old_assets.lookup.limit(1), models=models)
    stop_before_commit()
    with pytest.raises(InterruptedError):
        folder.save(new_assets)
    assert folder.load().models == old_assets.models
    assert_same_rows(folder.load().lookup, old_assets.lookup)
    folder.save(new_assets)
    assert folder.load().models == models
    assert folder.load().lookup.count() == 1 < old_assets.lookup.count()


@pytest.mark.parametrize(
    "query",
    [features.scoring_features, scoring.predict_flows, scoring.package_model_folder],
)
def test_deployed_model_features_must_be_valid_inputs(
    spark, small_dir, tmp_path, query
):
    feature_lists = [("inflow", ["mcc_77_share"]), ("outflow", ["out_flow_sum"])]
    with pytest.raises(MissingFeaturesError, match="mcc_77_share, out_flow_sum"):
        query(spark, write_warehouse(tmp_path, small_dir, model_features=feature_lists))


def test_packaging_raises_on_missing_model(spark, small, tmp_path):
    trees = (
        small.table("model_trees")
        .filter("flow != 'outflow' OR estimate != 'lo'")
        .collect()
    )
    folder = write_warehouse(tmp_path, small.folder, model_trees=trees)
    with pytest.raises(LookupError, match="outflow_lo"):
        scoring.package_model_folder(spark, folder)


def test_duplicate_dictionary_keys_keep_first_position_and_last_value(spark, tmp_path):
    types_path = tmp_path / "types.csv"
    groups_path = tmp_path / "groups.csv"
    types_path.write_text("direction,type\nOut,rfd\n,adj\nIn,rfd\n")
    groups_path.write_text(
        'mcc_group,explanation\n2.0,"Cafés, bars"\n1,\n', encoding="utf-8"
    )
    dictionaries = read_dictionaries(spark, str(types_path), str(groups_path))
    assert list(dictionaries.directions.items()) == [("rfd", "In"), ("adj", None)]
    assert list(dictionaries.mcc_groups.items()) == [(2, "Cafés, bars"), (1, None)]


def test_rejects_oversized_dictionary(spark):
    lines_df = spark.range(MAX_DICTIONARY_LINES + 1).selectExpr(
        "id AS line_no", "id", "1 AS value"
    )
    with pytest.raises(ValueError, match="at most"):
        load_dictionary(lines_df, "id", "value")
