"""Check tree predictions and Shapley values against row-wise traversal over all feature subsets."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cashtide.models.trees import Ensemble, Tree
from cashtide.plans import features, scoring
from cashtide.schema import FLOWS
from cashtide.sources.warehouse import Warehouse
from tests.support import assert_same_rows

NUM_FEATURES = 5
SPLIT_CONDITIONS = st.tuples(
    st.integers(0, NUM_FEATURES - 1), st.sampled_from([0.0, 1.0]), st.booleans()
)
BATCHES = arrays(
    float,
    (4, NUM_FEATURES),
    elements=st.sampled_from([np.nan, -1.0, 0.0, 0.5, 1.0, 2.0]),
)


@st.composite
def trees(draw) -> Tree:
    splits, leaves = [], []

    def build_subtree(depth: int) -> int:
        if depth == 5 or draw(st.integers(0, 2)) == 0:
            leaves.append((draw(st.floats(-100, 100)), draw(st.integers(1, 1000))))
            return -len(leaves)
        node_index = len(splits)
        splits.append(None)
        condition = draw(SPLIT_CONDITIONS)
        splits[node_index] = (
            *condition,
            build_subtree(depth + 1),
            build_subtree(depth + 1),
        )
        return node_index

    build_subtree(0)
    return Tree(
        *([split[field] for split in splits] for field in range(5)),
        *map(list, zip(*leaves)),
    )


def compute_conditional_expectation(
    tree: Tree, row, known_features, node: int
) -> tuple[float, int]:
    """Return a subtree's expected output given only ``known_features``, and its sample count."""
    if node < 0:
        return tree.leaf_value[-node - 1], tree.leaf_count[-node - 1]
    left_mean, left_count = compute_conditional_expectation(
        tree, row, known_features, tree.left_child[node]
    )
    right_mean, right_count = compute_conditional_expectation(
        tree, row, known_features, tree.right_child[node]
    )
    total_count = left_count + right_count
    value = row[tree.split_feature[node]]
    if tree.split_feature[node] not in known_features:
        return (
            left_mean * left_count + right_mean * right_count
        ) / total_count, total_count
    goes_left = (
        tree.missing_left[node] if math.isnan(value) else value <= tree.threshold[node]
    )
    return (left_mean if goes_left else right_mean), total_count


def brute_force_shapley_values(tree: Tree, row) -> np.ndarray:
    split_features = set(tree.split_feature)
    shapley_values = np.zeros(len(row))
    expectations = {
        frozenset(subset): compute_conditional_expectation(
            tree, row, subset, tree.root
        )[0]
        for size in range(len(split_features) + 1)
        for subset in combinations(split_features, size)
    }
    for subset, subset_expectation in expectations.items():
        for feature in split_features - subset:
            inverse_weight = len(split_features) * math.comb(
                len(split_features) - 1, len(subset)
            )
            shapley_values[feature] += (
                expectations[subset | {feature}] - subset_expectation
            ) / inverse_weight
    return shapley_values


@settings(deadline=None, database=None)
@given(st.lists(trees(), min_size=1, max_size=3), BATCHES)
def test_ensemble_matches_brute_force_reference(forest, batch):
    ensemble = Ensemble(forest)
    outputs = np.array(
        [
            [
                compute_conditional_expectation(t, row, range(NUM_FEATURES), t.root)[0]
                for t in forest
            ]
            for row in batch
        ]
    )
    expected_shapley = np.array(
        [sum(brute_force_shapley_values(t, row) for t in forest) for row in batch]
    )
    assert ensemble.predict(batch) == pytest.approx(outputs.sum(axis=1), abs=1e-9)
    assert ensemble.staged_predictions(batch) == pytest.approx(
        outputs.cumsum(axis=1), abs=1e-9
    )
    assert ensemble.shapley_values(batch) == pytest.approx(expected_shapley, abs=1e-9)
    reconstructed_predictions = ensemble.expected_value + expected_shapley.sum(axis=1)
    assert reconstructed_predictions == pytest.approx(outputs.sum(axis=1), abs=1e-9)


def test_deployed_model_attributions_match_brute_force(spark, awkward_dir):
    null_shares_user_filter = "user_id = 104"
    customer = (
        features.scoring_features(spark, awkward_dir)
        .where(null_shares_user_filter)
        .first()
    )
    expected = []
    for flow, model in Warehouse(spark, awkward_dir).models.items():
        row = np.array([customer[name] for name in model.features], dtype=float)
        forest = model.ensembles["point"].trees
        base_value = sum(
            compute_conditional_expectation(tree, row, (), tree.root)[0]
            for tree in forest
        )
        shapley_values = sum(brute_force_shapley_values(tree, row) for tree in forest)
        expected += [
            (104, flow.name, *pair, base_value)
            for pair in zip(model.features, shapley_values)
        ]
    attributions_df = scoring.prediction_attributions(spark, awkward_dir)
    assert_same_rows(attributions_df.where(null_shares_user_filter), expected)


def test_attributions_sum_to_predictions(spark, small_dir):
    attribution_sums_df = (
        scoring.prediction_attributions(spark, small_dir)
        .groupBy("user_id", "flow", "base_value")
        .sum("contribution")
        .selectExpr("user_id", "flow", "base_value + `sum(contribution)`")
    )
    predictions = scoring.predict_flows(spark, small_dir).collect()
    assert_same_rows(
        attribution_sums_df,
        [
            (row.user_id, f.name, row[f.prediction("point")])
            for row in predictions
            for f in FLOWS
        ],
    )


def test_feature_importance_ranks_by_mean_absolute_attribution(spark, awkward_dir):
    attributions_pdf = scoring.prediction_attributions(spark, awkward_dir).toPandas()
    expected = []
    for flow, flow_pdf in attributions_pdf.groupby("flow"):
        summaries = [
            (name, values.abs().mean(), values.min(), values.max())
            for name, values in flow_pdf.groupby("feature").contribution
        ]
        summaries.sort(key=lambda summary: -summary[1])
        expected += [
            (flow, *summary, rank) for rank, summary in enumerate(summaries, start=1)
        ]
    assert_same_rows(scoring.feature_importance(spark, awkward_dir), expected)
