"""Tests for training, truncating, scoring and saving random forests."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr

from tabreg import NoTrainingRows, TableSpec
from tabreg.dataset import Dataset
from tabreg.housing import HOUSING
from tabreg.operators import forest_training
from tabreg.operators.features import RAW_FEATURES, assemble_features, derive
from tabreg.operators.forest import Forest, feature_importances
from tabreg.operators.forest_training import ForestParams, TrainingLayout, fit_forest
from tabreg.runtime import local_frame
from tabreg.sources.models import load_model, save_model
from tabreg.sources.tables import read_blocks, read_stored_forest
from tests.brute_force import FEATURES, LABEL, assert_rows
from tests.compare import assert_same_rows, get_physical_plan

SMALL_FOREST_PARAMS = ForestParams(num_trees=12, max_depth=4)
FOUR_PARTITION_LAYOUT = TrainingLayout(rows_per_partition=110)


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(read_blocks(spark, odd_dir), HOUSING)


@pytest.fixture(scope="module")
def forest(data):
    return fit_forest(data.train, HOUSING, SMALL_FOREST_PARAMS)


def test_node_table_matches_mllib_predictions_and_importances(data):
    fitted_forest = fit_forest(
        data.train, HOUSING, ForestParams(num_trees=6, max_depth=12)
    )
    train_df = assemble_features(data.train, FEATURES)
    mllib_model = RandomForestRegressor(
        featuresCol=RAW_FEATURES, labelCol=LABEL, numTrees=6, maxDepth=12, seed=42
    ).fit(train_df.repartition(1).sortWithinPartitions(RAW_FEATURES))

    df = assemble_features(data.rows, FEATURES)
    expected = mllib_model.transform(df).select("block_id", "prediction").collect()
    for model in (fitted_forest, Forest(fitted_forest.nodes, FEATURES)):
        assert_rows(
            model.transform(df).select("block_id", "prediction"), expected, 1e-12
        )
    importances = feature_importances(fitted_forest).select("feature", "importance")
    assert_rows(
        importances,
        zip(FEATURES, mllib_model.featureImportances.toArray()),
        tolerance=1e-12,
    )


def test_stump_finds_best_split(spark):
    rows = [(i, float(i % 10), 1.0 if i % 10 < 4 else 3.0) for i in range(100)]
    train_df = local_frame(spark, rows, "id bigint, x double, y double")
    stump = fit_forest(
        train_df, TableSpec(("id",), "y", ("x",)), ForestParams(1, 1), bootstrap=False
    )
    leaves = [(1, 2, None, None, 1.0, None, 40), (1, 3, None, None, 3.0, None, 60)]
    assert_rows(stump.nodes, [(1, 1, "x", 3.5, 2.2, 0.96, 100), *leaves])


def test_each_tree_uses_distinct_bootstrap_sample(forest):
    roots = forest.nodes.filter("node_no = 1").collect()
    assert sorted(root.tree_id for root in roots) == list(range(1, 13))
    assert len({root.node_value for root in roots}) == 12


def test_truncated_forest_matches_smaller_fit(data, forest):
    smaller_forest = fit_forest(
        data.train, HOUSING, ForestParams(num_trees=10, max_depth=2)
    )
    scored = [
        model.transform(data.rows).toArrow()
        for model in (forest.cut(10, 2), smaller_forest)
    ]
    assert_same_rows(*scored)


def test_full_forest_is_independent_of_partitioning_and_test_labels(data):
    relabeled_df = data.underived.withColumn(
        LABEL, expr(f"IF(split = 'test', -99D, {LABEL})")
    )
    repartitioned = Dataset(relabeled_df.drop("split").repartition(5), HOUSING)
    models = [
        fit_forest(dataset.train, HOUSING, layout=FOUR_PARTITION_LAYOUT)
        for dataset in (data, repartitioned)
    ]
    assert_same_rows(*(model.nodes.toArrow() for model in models), tolerance=0)


def test_fit_is_deterministic_after_cache_and_shuffle_output_loss(
    spark, data, monkeypatch
):
    baseline = fit_forest(
        data.train, HOUSING, ForestParams(3, 6), layout=FOUR_PARTITION_LAYOUT
    )
    original_fit = RandomForestRegressor.fit
    env = spark._jvm.org.apache.spark.SparkEnv.get()

    def fit_after_executor_loss(estimator, df):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            env.blockManager().master().removeRdd(rdd_id, True)
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_after_executor_loss)
    recomputed = fit_forest(
        data.train, HOUSING, ForestParams(3, 6), layout=FOUR_PARTITION_LAYOUT
    )
    assert_same_rows(recomputed.nodes.toArrow(), baseline.nodes.toArrow(), tolerance=0)


@pytest.mark.parametrize(("trees_per_fit", "sizes"), [(2, [1, 2, 2]), (100, [5])])
def test_layout_determines_tree_groups_and_partition_count(
    data, monkeypatch, trees_per_fit, sizes
):
    original_fit = RandomForestRegressor.fit
    fit_calls = []

    def spy_fit(estimator, df):
        fit_calls.append((estimator.getNumTrees(), df.rdd.getNumPartitions()))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    forest = fit_forest(
        data.train,
        HOUSING,
        ForestParams(5, 2),
        layout=TrainingLayout(110, trees_per_fit),
    )
    assert sorted(fit_calls) == [(size, 4) for size in sizes]
    assert forest.model.getNumTrees == len(forest.model.trees) == 5
    assert forest.model.getMaxDepth() == 2


def test_large_table_fills_partitions_before_adding_more(spark, monkeypatch):
    original_fit = RandomForestRegressor.fit
    fit_calls = []

    def spy_fit(estimator, df):
        fit_calls.append((df.count(), df.rdd.getNumPartitions()))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    train_df = spark.range(200_000).selectExpr(
        "id", "double(id) AS x", "double(id % 7) AS y"
    )
    fit_forest(train_df, TableSpec(("id",), "y", ("x",)), ForestParams(1, 1))
    assert fit_calls == [(200_000, 4)]
    assert [
        TrainingLayout().partitions(n) for n in (0, 1, 60_000, 10**6, 10**8)
    ] == [0, 1, 2, 4, 100]


def test_groups_that_would_spill_train_sequentially_with_same_result(
    data, forest, monkeypatch
):
    original_fit = RandomForestRegressor.fit
    active_fits = set()
    fit_calls = []

    def spy_fit(estimator, df):
        active_fits.add(estimator)
        model = original_fit(estimator, df)
        fit_calls.append(
            (len(active_fits), df.storageLevel.useMemory, estimator.getCacheNodeIds())
        )
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(forest_training, "_CACHED_BYTES_PER_CORE", 100)
    sequential_forest = fit_forest(data.train, HOUSING, SMALL_FOREST_PARAMS)
    assert fit_calls == [(1, False, False)] * 2
    assert_same_rows(
        sequential_forest.nodes.toArrow(), forest.nodes.toArrow(), tolerance=0
    )


def test_newly_fitted_forest_scores_in_jvm_and_matches_node_table(data, forest):
    jvm_scored_df = forest.transform(data.all_rows)
    assert "Python" not in get_physical_plan(jvm_scored_df)
    node_scored_df = Forest(forest.nodes, FEATURES).transform(data.all_rows)
    assert_same_rows(jvm_scored_df.toArrow(), node_scored_df.toArrow())


def test_fit_rejects_empty_input_and_invalid_params(data):
    with pytest.raises(NoTrainingRows):
        fit_forest(data.train.limit(0), HOUSING)
    for params in (ForestParams(0, 5), ForestParams(5, -1), ForestParams(5, 5, 0)):
        with pytest.raises(ValueError, match="must"):
            fit_forest(data.train, HOUSING, params)


def test_forest_over_broadcast_limit_scores_identically_without_shuffle(spark, odd_dir):
    nodes = read_stored_forest(spark, odd_dir).nodes
    df = derive(read_blocks(spark, odd_dir), HOUSING.derived)
    ungrouped_forest = Forest(nodes, FEATURES)
    grouped_forest = Forest(nodes, FEATURES, max_broadcast_nodes=150)
    for method in (Forest.transform, Forest.with_staged_predictions, Forest.explain):
        result_df = method(grouped_forest, df)
        assert "Exchange" not in get_physical_plan(
            result_df
        ) and "zip_with" in get_physical_plan(result_df)
        assert_same_rows(result_df.toArrow(), method(ungrouped_forest, df).toArrow())


def test_forest_without_roots_predicts_null(data, forest):
    rootless_forest = Forest(forest.nodes.filter("node_no > 1"), FEATURES)
    assert_rows(
        rootless_forest.transform(data.rows).select("prediction").distinct(), [(None,)]
    )
    assert rootless_forest.within_reach(data.rows).isEmpty()


def test_loaded_forest_is_unaffected_by_overwriting_model_path(data, forest, tmp_path):
    path = f"{tmp_path}/model"
    save_model(forest, path)
    loaded = load_model(path)
    save_model(forest.cut(1, 0), path)
    assert_same_rows(
        *(model.transform(data.rows).toArrow() for model in (loaded, forest))
    )
    assert (
        load_model(path).transform(data.rows).select("prediction").distinct().count()
        == 1
    )
