"""Tests for the NumPy kernels on generated data. No Spark session is required."""

import math
import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabreg.kernels import batches, pair_moments
from tabreg.kernels.least_squares import Moments, elastic_net
from tabreg.kernels.trees import heap_numbers, pack_trees, predict_per_tree
from tests.brute_force import predict_forest

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)


def compute_moments(rows):
    return Moments(
        len(rows), rows.mean(0), rows.min(0), rows.max(0), np.cov(rows.T, bias=True)
    )


@deterministic_settings
@given(
    rng_strategy,
    st.integers(2, 40),
    st.sampled_from([1e-3, 0.01, 1]),
    st.floats(0, 0.99),
)
def test_elastic_net_minimizes_objective(rng, n, penalty, l1_ratio):
    x = (
        rng.normal(size=(n, 4))
        @ rng.normal(size=(4, 6))
        * 10.0 ** rng.integers(-3, 4, size=6)
    )
    x = np.column_stack([x, x[:, 0], np.full(n, 0.1)])
    y = x[:, 0] / x[:, 0].std() + rng.normal(size=n)
    fit = elastic_net(compute_moments(np.column_stack([x, y])), penalty, l1_ratio)

    def objective(coefficients):
        weights = coefficients * x.std(axis=0)
        reg = l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * weights @ weights / (
            2 * y.std()
        )
        return np.var(y - x @ coefficients) / 2 + penalty * reg

    steps = np.eye(8)[:7] * 1e-5 / x[:, :7].std(axis=0)[:, None]
    perturbed_losses = [
        objective(fit.coefficients + step) for step in (*steps, *-steps)
    ]
    assert objective(fit.coefficients) <= min(perturbed_losses)
    assert fit.coefficients[0] == pytest.approx(fit.coefficients[6], rel=1e-6, abs=1e-9)
    assert fit.coefficients[7] == 0
    assert np.mean(x @ fit.coefficients + fit.intercept) == pytest.approx(y.mean())


@deterministic_settings
@given(rng_strategy, st.integers(2, 18))
def test_merged_moments_match_full_dataset(rng, split_idx):
    rows = rng.normal(size=(20, 3)) + [1e6, 0, -5]
    merged = compute_moments(rows[:split_idx]).merge(compute_moments(rows[split_idx:]))
    for actual, expected in zip(merged, compute_moments(rows)):
        np.testing.assert_allclose(actual, expected, atol=1e-8)


@deterministic_settings
@given(rng_strategy, st.integers(0, 30))
def test_pair_moments_use_pairwise_finite_rows(rng, split_idx):
    rows = rng.normal(size=(30, 4)) + 1e6
    rows[rng.random(rows.shape) < 0.15] = rng.choice([np.nan, np.inf])
    vectors = pa.array(rows.tolist())
    partial_moments = map(
        pair_moments.of_vectors, (vectors[:split_idx], vectors[split_idx:])
    )
    n, co_moments, mean, m2, mins, maxs = pair_moments.merge(*partial_moments)
    for i, j in np.ndindex(4, 4):
        pair = rows[:, [i, j]][np.isfinite(rows[:, [i, j]]).all(axis=1)]
        assert n[i, j] == len(pair)
        assert co_moments[i, j] == pytest.approx(
            (pair - pair.mean(0)).prod(1).sum(), abs=1e-6
        )
        values = pair[:, 0]
        assert (mean[i, j], m2[i, j]) == pytest.approx(
            (values.mean(), values.var() * len(values))
        )
        assert (mins[i, j], maxs[i, j]) == (values.min(), values.max())


def test_pair_moments_are_numerically_stable_for_wide_ragged_vectors_with_nans():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2000, 60)) + rng.normal(size=(2000, 1))
    rows[rng.random(rows.shape) < 0.01] = np.nan
    # Column 1 is populated only in rows where column 0 is an extreme outlier.
    rows[:50, 0] += 1e6
    rows[50:, 1] = rows[3:, -1] = np.nan
    vectors = pa.array([*rows[:3].tolist(), *rows[3:, :-1].tolist(), None, []])
    _, co_moments, _, m2, _, _ = pair_moments.of_vectors(vectors)
    for i, j in np.ndindex(60, 60):
        pair = rows[:, [i, j]][np.isfinite(rows[:, [i, j]]).all(axis=1)]
        correlation = co_moments[i, j] / math.sqrt(m2[i, j] * m2[j, i])
        assert correlation == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)


def generate_random_tree(rng, tree_id, node_no, depth):
    """Yield nodes with missing children, early leaves and thresholds that often tie with inputs."""
    if rng.random() > 0.03:
        split_feature = int(rng.integers(3)) if depth and rng.random() > 0.05 else -1
        yield (tree_id, node_no), (split_feature, float(rng.integers(8)), rng.random())
    for child in (2 * node_no, 2 * node_no + 1) if depth else ():
        yield from generate_random_tree(rng, tree_id, child, depth - 1)


@deterministic_settings
@given(rng_strategy, st.sampled_from([(3, 9), (7, 6), (230, 2)]))
def test_packed_tree_predictions_match_reference_traversal(rng, shape):
    n_trees, depth = shape
    nodes = dict(
        node for i in range(n_trees) for node in generate_random_tree(rng, i, 1, depth)
    )
    nodes[-1, 1] = (-1, math.nan, 0.5)
    columns = zip(*((*node_key, *node) for node_key, node in nodes.items()))
    names = ["tree_id", "node_no", "position", "threshold", "node_value"]
    packed_trees = pack_trees(pa.table(list(map(list, columns)), names))
    rows = rng.integers(8, size=(20, 3)).astype(float)
    predictions = np.vstack(
        list(predict_per_tree(packed_trees, list(map(pa.array, rows.T))))
    )
    expected = [predict_forest(nodes, dict(enumerate(row))) for row in rows]
    np.testing.assert_allclose(predictions.mean(axis=1), expected)


def test_deep_trees_use_16_bytes_per_node_and_are_batch_size_invariant():
    rng = np.random.default_rng(3)
    node_nos = np.tile(np.arange(1, 2**13), 3)
    nodes = {
        "tree_id": np.arange(3).repeat(2**13 - 1),
        "node_no": node_nos,
        "position": np.where(node_nos < 2**12, rng.integers(5, size=len(node_nos)), -1),
        "threshold": rng.integers(32, size=len(node_nos)).astype(float),
        "node_value": rng.random(len(node_nos)),
    }
    trees = pack_trees(pa.table(nodes))
    rows = rng.integers(-1, 33, size=(20_000, 5)).astype(float)
    assert len(pickle.dumps(trees)) < 17 * len(node_nos)

    def predict(batch):
        return np.vstack(list(predict_per_tree(trees, list(map(pa.array, batch.T)))))

    nodes_by_key = {
        node[:2]: node[2:] for node in zip(*(col.tolist() for col in nodes.values()))
    }
    expected = [
        predict_forest(nodes_by_key, dict(enumerate(row))) for row in rows[::400]
    ]
    np.testing.assert_allclose(predict(rows)[::400].mean(axis=1), expected)
    for batch_size in (0, 1, 6000):
        np.testing.assert_array_equal(
            predict(rows[:batch_size]), predict(rows)[:batch_size]
        )


def test_converts_child_indices_to_heap_numbers():
    left = np.array([1, -1, 3, -1, -1])
    right = np.array([2, -1, 4, -1, -1])
    assert heap_numbers(left, right).tolist() == [1, 2, 3, 6, 7]


def test_null_keys_form_their_own_group():
    batch = pa.record_batch({"key": [1, None, 1, None], "value": [1.0, 2.0, 3.0, 4.0]})
    groups = {
        k: v.to_pylist()
        for k, v in batches.iter_group_values([batch], ["key"], "value")
    }
    assert groups == {(1,): [1.0, 3.0], (None,): [2.0, 4.0]}
