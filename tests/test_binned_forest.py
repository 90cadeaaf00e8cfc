"""Tests for training forests on packed feature bins, the code path used for large tables."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from tabreg import TableSpec
from tabreg.dataset import Dataset
from tabreg.kernels import binned_rows
from tabreg.kernels.histograms import (
    BINS,
    TreeGrower,
    BinnedPartition,
    BootstrapSample,
    bin_edges,
    child_nodes,
)
from tabreg.operators.binned_growth import grow_nodes
from tabreg.operators.evaluation import evaluate_predictions
from tabreg.operators.features import assemble_features
from tabreg.operators.forest import Forest, feature_importances
from tabreg.operators.forest_export import load_forest_pipeline
from tabreg.operators.forest_training import ForestParams, TrainingLayout, fit_forest
from tabreg.operators.validation import refit_on_top_features
from tabreg.runtime import reusing_scratch, write_through
from tabreg.sources.models import load_model
from tabreg.workflow import run_workflow
from tests.brute_force import assert_rows
from tests.compare import assert_same_rows

SPEC = TableSpec(("id",), "y", ("a", "b", "c"))
N_ROWS = 3000
BINNED_LAYOUT = TrainingLayout(rows_per_partition=N_ROWS // 2, max_mllib_rows=0)


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(1)
    a, b, c = rng.integers(0, 20, (3, N_ROWS)).astype(float)
    y = a + 0.1 * b * c + rng.normal(size=N_ROWS)
    columns = {"id": np.arange(N_ROWS), "a": a, "b": b, "c": c, "y": y}
    return write_through(spark.createDataFrame(pa.table(columns)).coalesce(2))


@pytest.fixture(scope="module")
def forest(train):
    return fit_forest(train, SPEC, ForestParams(12, 3), layout=BINNED_LAYOUT)


@pytest.fixture
def without_mllib(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("MLlib was asked for a forest")

    monkeypatch.setattr(RandomForestRegressor, "fit", fail_on_fit)


@pytest.mark.usefixtures("without_mllib")
def test_refit_on_large_table_bypasses_mllib(spark):
    df = spark.range(300_000, numPartitions=2).selectExpr(
        "id",
        "double(id % 2) AS a",
        "double(id) AS b",
        "id % 2 * 5D AS y",
        "IF(id < 1000, 'test', 'train') AS split",
    )
    refits = refit_on_top_features(
        df, TableSpec(("id",), "y", ("a", "b")), 1, ForestParams(9, 1)
    )
    full, reduced = refits.orderBy(-refits.n_features).collect()
    assert (full.n_test, reduced.n_test, reduced.feature_names) == (1000, 1000, "a")
    assert reduced.test_rmse == 0 < full.test_rmse


def test_tree_matches_mllib_without_sampling(train):
    options = {"bootstrap": False, "featureSubsetStrategy": "all"}
    mllib_forest = fit_forest(train, SPEC, ForestParams(1, 4, 150), **options)
    binned_nodes = grow_nodes(
        train, SPEC, N_ROWS, 3, 1, TreeGrower(3, 3, 4, 150, 42, bootstrap=False)
    )
    assert_same_rows(
        binned_nodes.drop("impurity").toArrow(), mllib_forest.nodes.toArrow()
    )
    variance = train.selectExpr("var_pop(y)").first()[0]
    assert binned_nodes.where("node_no = 1").first().impurity == pytest.approx(variance)


def test_trees_sample_independently_and_preserve_row_counts(forest):
    nodes = forest.nodes.toPandas()
    roots = nodes[nodes.node_no == 1].set_index("tree_id").sort_index()
    assert list(roots.index) == list(range(1, 13))
    assert roots.node_value.nunique() == 12 and set(roots.feature) == set(SPEC.features)
    assert list(roots.n_rows) == pytest.approx([N_ROWS] * 12, rel=0.07)
    assert (
        nodes[nodes.feature.isna()].groupby("tree_id").n_rows.sum().equals(roots.n_rows)
    )


def test_smaller_fit_on_repartitioned_data_matches_truncated_forest(train, forest):
    smaller_forest = fit_forest(
        train.repartition(5), SPEC, ForestParams(7, 2), layout=BINNED_LAYOUT
    )
    scored = (
        model.transform(train).toArrow() for model in (forest.cut(7, 2), smaller_forest)
    )
    assert_same_rows(*scored, tolerance=0)


def test_mllib_model_matches_node_table_predictions_and_importances(train, forest):
    mllib_scored_df = forest.model.transform(assemble_features(train, SPEC.features))
    expected = (
        Forest(forest.nodes, SPEC.features).transform(train).select("id", "prediction")
    )
    assert_rows(
        mllib_scored_df.select("id", "prediction"), expected.collect(), tolerance=1e-12
    )
    importances = zip(SPEC.features, forest.model.featureImportances.toArray())
    assert_rows(
        feature_importances(forest).select("feature", "importance"), importances, 1e-12
    )


def test_duplicate_rows_are_all_counted_in_single_leaf(spark):
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "1 AS id", "2 AS a", "0.1D AS y"
    )
    spec = TableSpec(("id",), "y", ("a",))
    grower = TreeGrower(1, 1, 12, 1, -1, bootstrap=False)
    nodes = grow_nodes(duplicates_df, spec, 50_000, 4, 1, grower).drop("impurity")
    assert_rows(nodes, [(1, 1, None, None, 0.1, None, 50_000)])


def test_bin_edges_are_equal_frequency_even_with_skew():
    values = np.arange(3200.0)
    bin_counts = np.bincount(bin_edges(values, np.ones(3200)).searchsorted(values))
    assert list(bin_counts) == [100] * BINS
    edges = bin_edges(values, np.append(np.ones(3199), 3201))
    assert (len(edges), edges[0], edges[-1]) == (BINS // 2, 199.5, 3198.5)


def test_branchwise_growth_matches_levelwise_in_fewer_passes(train, monkeypatch):
    grower, passes = TreeGrower(3, 2, 11, 1, 42), []
    by_levels = grow_nodes(
        train, SPEC, N_ROWS, 2, 1, grower, max_branch_rows=0
    ).toArrow()
    original_map_in_arrow = type(train).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        passes.append(schema)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(train), "mapInArrow", spy_map_in_arrow)
    by_branches = grow_nodes(
        train, SPEC, N_ROWS, 2, 1, grower, max_branch_rows=700
    ).toArrow()
    assert len(passes) < 9 and max(by_branches["node_no"].to_pylist()) >= 2**11
    assert_same_rows(
        *(tree.select(["node_value", "n_rows"]) for tree in (by_branches, by_levels))
    )


def test_save_collects_only_roots_and_native_spark_loads_all_nodes(
    spark, train, tmp_path, monkeypatch
):
    forest = fit_forest(train, SPEC, ForestParams(2, 12), layout=BINNED_LAYOUT)
    original_load = RandomForestRegressionModel.load
    loaded_node_counts = []

    def spy_load(path):
        loaded_node_counts.append((model := original_load(path)).totalNumNodes)
        return model

    monkeypatch.setattr(RandomForestRegressionModel, "load", spy_load)
    forest.save_behind(Dataset(train, SPEC).preprocessor, path := f"{tmp_path}/model")
    assert loaded_node_counts == [2]
    jvm_pipeline = spark._jvm.org.apache.spark.ml.PipelineModel.load(path)
    jvm_forest = jvm_pipeline.stages()[3]
    assert (jvm_forest.getNumTrees(), jvm_forest.getMaxDepth()) == (2, 12)
    assert jvm_forest.totalNumNodes() == forest.nodes.count()
    scored_dfs = type(train)(
        jvm_pipeline.transform(train._jdf), spark
    ), forest.transform(train)
    assert_same_rows(*(df.select("id", "prediction").toArrow() for df in scored_dfs))


def test_workflow_tunes_saves_and_reloads_binned_forests(train, tmp_path):
    grid = [ForestParams(3, 0), ForestParams(3, 2)]
    result = run_workflow(
        train, SPEC, str(tmp_path), ForestParams(2, 0), grid, BINNED_LAYOUT
    )
    summary = result.summary.first()
    assert (summary.status, summary.max_depth) == ("ok", 2)
    test_metrics = evaluate_predictions(
        result.forest.transform(result.data.test), "y"
    ).first()
    assert summary.test_rmse == pytest.approx(test_metrics.rmse, rel=1e-12)


@pytest.mark.usefixtures("without_mllib")
def test_fit_in_micro_batch_writes_nodes_to_reused_scratch_dir(train, tmp_path):
    with reusing_scratch(str(tmp_path)):
        nodes = fit_forest(train, SPEC, ForestParams(2, 1), layout=BINNED_LAYOUT).nodes
    assert nodes.count() == 6
    assert {str(tmp_path) in file for file in nodes.inputFiles()} == {True}


@pytest.mark.parametrize("depth", [0, 1, 5, 8, 11])
def test_mask_based_node_assignment_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, BINS, (333, 40), dtype=np.uint8)
    labels = np.arange(333.0)
    partition = BinnedPartition(
        [(0, bins[:70], labels[:70]), (70, bins[70:], labels[70:])]
    )
    grower = TreeGrower(40, 1, depth, 1, 42, bootstrap=False)
    for tree_id in range(12):
        split_by_node, level = {}, np.array([1])
        for _ in range(depth):
            level = level[(level < 3) | (rng.random(len(level)) < 0.85)]
            split_by_node |= {
                node: (rng.integers(40), rng.integers(BINS - 1))
                for node in level.tolist()
            }
            level = child_nodes(level)
        expected_leaves = []
        for row in bins:
            node = 1
            while node in split_by_node:
                node = 2 * node + int(
                    row[split_by_node[node][0]] > split_by_node[node][1]
                )
            expected_leaves.append(node)
        target_nodes = np.unique(expected_leaves)[::2]
        splits = np.array(
            [(node, *split) for node, split in split_by_node.items()], np.int64
        ).reshape(-1, 3)
        samples = grower.draw(partition, tree_id, splits, target_nodes)
        actual = [
            pair
            for sample in samples
            for pair in zip(sample.labels, target_nodes[sample.slots])
        ]
        assert actual == [
            (row, node)
            for row, node in enumerate(expected_leaves)
            if node in target_nodes
        ]


@pytest.mark.parametrize("layout", [BINNED_LAYOUT, TrainingLayout()])
def test_saved_node_predictions_match_native_spark_exactly(
    spark, train, tmp_path, layout
):
    df = train.toDF("id", "a.1", "`b`", "c", "y")
    spec = TableSpec(("id",), "y", ("c", "`b`", "a.1"))
    path = f"{tmp_path}/model"
    forest = fit_forest(df, spec, ForestParams(10, 4), layout=layout)
    forest.save_behind(Dataset(df, spec).preprocessor, path)
    models = load_forest_pipeline(spark, path), load_model(path)
    actual, expected = (
        dict(m.transform(df).select("id", "prediction").collect()) for m in models
    )
    assert actual == expected and len(actual) == N_ROWS


def test_workflow_collects_tuned_nodes_lazily(train, tmp_path, monkeypatch):
    original_load = RandomForestRegressionModel.load
    loaded_node_counts = []

    def spy_load(path):
        loaded_node_counts.append((model := original_load(path)).totalNumNodes)
        return model

    monkeypatch.setattr(RandomForestRegressionModel, "load", spy_load)
    grid = [ForestParams(2, 1)]
    result = run_workflow(
        train, SPEC, str(tmp_path), ForestParams(2, 0), grid, BINNED_LAYOUT
    )
    assert set(loaded_node_counts) == {2}
    assert result.model.stages[-1].totalNumNodes == result.forest.nodes.count() == 6


def test_split_selection_for_many_small_nodes_does_not_copy_histograms():
    rng = np.random.default_rng(2)
    rows = np.arange(4 * 4096)
    nodes = np.arange(4096, 8192)
    bins = rng.integers(0, BINS, (len(rows), 5), dtype=np.uint8)
    labels = rng.normal(size=len(rows))
    grower = TreeGrower(5, 5, 15, 1, 42)
    histograms = grower.add_up(
        [BootstrapSample(bins, rows, labels, np.ones_like(rows), rows // 4)], 1, nodes
    )
    tracemalloc.start()
    try:
        gains = grower.choose(histograms, 1, nodes)["gain"]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < histograms.nbytes / 4
    for gain, node_bins, y in zip(
        gains[::37], bins.reshape(-1, 4, 5)[::37], labels.reshape(-1, 4)[::37]
    ):
        left_masks = [
            column <= threshold
            for column in node_bins.T
            for threshold in column
            if threshold < column.max()
        ]
        min_impurity = min(
            y[left].var() * left.mean() + y[~left].var() * (~left).mean()
            for left in left_masks
        )
        assert gain == pytest.approx(y.var() - min_impurity)


def test_branch_growth_is_independent_of_chunking():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, BINS, (900, 6), dtype=np.uint8)
    labels = rng.normal(size=900)

    def grow_branch(n_chunks):
        chunks = np.split(np.arange(900), n_chunks)
        samples = [
            BootstrapSample(bins, rows, labels[rows], rows % 3 + 1, 0 * rows)
            for rows in chunks
        ]
        return pa.concat_tables(
            map(pa.table, TreeGrower(6, 2, 14, 2, 42).finish(samples, 1, 3))
        )

    assert grow_branch(9).drop_columns("impurity") == grow_branch(1).drop_columns(
        "impurity"
    )
    assert grow_branch(9)["impurity"].to_numpy() == pytest.approx(
        grow_branch(1)["impurity"].to_numpy()
    )


def test_histogram_serialization_is_sparse_and_lossless():
    rng = np.random.default_rng(4)
    grower = TreeGrower(6, 6, 5, 1, 42, bootstrap=False)
    splits = np.array([[1, 0, 0], [3, 1, 1]])
    nodes = np.array([6, 7])
    sparse_batches, dense_histograms = [], 0
    for chunk_id, (n_rows, n_bins) in enumerate(
        [(5, 1), (50, 3), (5000, 3), (400_000, 3)]
    ):
        bins = rng.integers(0, n_bins, (n_rows, 6), dtype=np.uint8)
        labels = rng.normal(size=n_rows)
        input_batch = pa.record_batch(
            {"run": [chunk_id], "bins": [bins.tobytes()], "y": [labels.tobytes()]}
        )
        sparse_batches += binned_rows.send_histograms(
            grower, [(1, splits, nodes)], [input_batch]
        )
        samples = grower.draw(
            BinnedPartition([(chunk_id, bins, labels)]), 1, splits, nodes
        )
        dense_histograms += grower.add_up(samples, 1, nodes)
    assert max(batch.nbytes for batch in sparse_batches) < dense_histograms.nbytes / 8
    best_splits = binned_rows.choose_cuts(
        grower, pa.Table.from_batches(sparse_batches[::-1])
    )
    assert best_splits == pa.table(grower.choose(dense_histograms, 1, nodes))
