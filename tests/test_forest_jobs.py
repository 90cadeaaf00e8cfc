"""Tests for jobs that train full-size forests: held-out accuracy and consistency across jobs."""

import numpy as np
import pandas as pd
import pytest

from tabreg.operators.forest_training import node_table
from tabreg.plans import training, validation
from tabreg.sources.models import load_model
from tabreg.sources.tables import read_blocks
from tests.brute_force import (
    FEATURES,
    LABEL,
    ElasticNet,
    assert_rows,
    predict_forest,
    metrics,
    read_report,
    scorable_readings,
    split_train_test,
    usable_blocks,
)

PREPROCESSING_STAGES = ["SQLTransformer", "VectorAssembler", "StandardScalerModel"]


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    """Return the usable blocks of the edge-case dataset, joined with the forest's `prediction`."""
    scored = training.forest_predictions(spark, odd_dir).toPandas()
    usable = usable_blocks(odd_dir)
    merged = usable.assign(label=usable[LABEL]).merge(scored, validate="1:1")
    assert len(merged) == len(usable) == len(scored)
    return merged


@pytest.fixture(scope="module")
def linear(rows):
    return ElasticNet(split_train_test(rows)[0])


def forest_metrics(rows):
    return metrics(rows.label, rows.prediction)


def test_forest_outperforms_linear_model_on_held_out_blocks(
    spark, medium_dir, tmp_path
):
    metric_rows = training.train_base_models(spark, medium_dir, str(tmp_path)).collect()
    actual = {(row.model_name, row.split): row[2:] for row in metric_rows}
    train, test = split_train_test(usable_blocks(medium_dir))
    scored = pd.read_parquet(tmp_path / "scored_test")
    assert len(actual) == 4
    assert actual["linear", "test"] == pytest.approx(
        (len(test), *ElasticNet(train).metrics(test))
    )
    assert actual["forest", "test"][1:] == pytest.approx(
        metrics(scored[LABEL], scored.prediction)
    )
    assert actual["forest", "test"][1] < 0.85 * actual["linear", "test"][1]
    top_feature = read_report(tmp_path / "reports/feature_importance").iloc[0]
    assert top_feature.feature == "med_inc" and top_feature.importance > 0.3


def test_predictions_are_within_training_label_range(rows):
    labels = split_train_test(rows)[0].label
    assert rows.prediction.between(labels.min(), labels.max()).all()


def test_predicted_vs_actual_sample_matches_full_predictions(spark, odd_dir, rows):
    sample = rows[(rows.split == "test") & (rows.drawn < 0.1)]
    expected = zip(
        sample.block_id,
        sample.label,
        sample.prediction,
        sample.label - sample.prediction,
    )
    assert_rows(
        training.predicted_vs_actual_sample(spark, odd_dir), expected, tolerance=0
    )


def test_comparison_and_importance_reports(spark, odd_dir, rows, linear, tmp_path):
    train, test = split_train_test(rows)
    rmse_gap_pct = (
        (linear.rmse(test) - forest_metrics(test)[0]) / linear.rmse(test) * 100
    )
    expected = [
        (
            name,
            len(train),
            len(test),
            *np.ravel([evaluate(train), evaluate(test)], "F"),
            is_best,
            abs(rmse_gap_pct),
        )
        for name, evaluate, is_best in (
            ("linear", linear.metrics, False),
            ("forest", forest_metrics, True),
        )
    ]
    assert_rows(
        training.compare_and_save_reports(spark, odd_dir, str(tmp_path)), expected, 1e-4
    )
    assert list(read_report(tmp_path / "reports/comparison").model_name) == [
        "linear",
        "forest",
    ]

    top_features = read_report(tmp_path / "reports/feature_importance")
    assert (
        list(top_features.rank_no) == list(range(1, 11))
        and top_features.importance.is_monotonic_decreasing
    )
    assert 10 / 13 <= top_features.importance.sum() < 1
    assert_rows(
        training.forest_top_features(spark, odd_dir),
        top_features.itertuples(index=False),
    )


def test_reloaded_models_score_raw_feed(spark, odd_dir, rows, linear, tmp_path):
    scored = training.save_reload_and_score(spark, odd_dir, str(tmp_path))
    stages_by_model = {
        name: load_model(f"{tmp_path}/models/{name}").stages
        for name in ("linear", "forest")
    }
    for stages in stages_by_model.values():
        assert [type(stage).__name__ for stage in stages[:-1]] == PREPROCESSING_STAGES
    node_rows = node_table(spark, stages_by_model["forest"][-1:], FEATURES).collect()
    nodes = {node[:2]: node[2:5] for node in node_rows}

    def predict_by_traversal(pdf):
        return [predict_forest(nodes, row) for row in pdf[FEATURES].to_dict("records")]

    feed = scorable_readings(odd_dir)
    expected = zip(
        feed.record_id, feed.block_id, linear.predict(feed), predict_by_traversal(feed)
    )
    assert_rows(scored, expected, tolerance=1e-4)
    np.testing.assert_allclose(predict_by_traversal(rows), rows.prediction)


def test_county_holdout_validation(spark, odd_dir, rows):
    with_county = rows[rows.county_id.notna()]
    report = validation.county_holdout_validation(spark, odd_dir).collect()
    assert [row.fold for row in report] == [0, 1]
    for row in report:
        holdout, train = (
            with_county[with_county.county_fold == fold]
            for fold in (row.fold, 1 - row.fold)
        )
        assert (row.n_counties, row.n_rows) == (
            holdout.county_id.nunique(),
            len(holdout),
        )
        assert row.linear_rmse == pytest.approx(ElasticNet(train).rmse(holdout))
        assert row.forest_rmse < row.linear_rmse


def test_learning_curve(spark, odd_dir, rows):
    train, test = split_train_test(rows)
    curve = validation.learning_curve(spark, odd_dir).collect()
    assert [row.train_pct for row in curve] == [10, 25, 50, 100]
    for row in curve:
        sample = train[train.drawn < row.train_pct / 100]
        assert row.n_train == len(sample)
        assert row.linear_test_rmse == pytest.approx(ElasticNet(sample).rmse(test))
    assert curve[0].forest_test_rmse > curve[-1].forest_test_rmse
    assert curve[-1].forest_test_rmse == pytest.approx(forest_metrics(test)[0])


def test_refit_on_top_features(spark, odd_dir, rows, linear):
    reduced, full = sorted(validation.refit_on_top_features(spark, odd_dir).collect())
    test = split_train_test(rows)[1]
    selected_features = reduced.feature_names.split(",")
    assert full[:3] == (13, ",".join(FEATURES), len(test))
    assert full[3:] == pytest.approx(forest_metrics(test))
    assert (
        selected_features == [name for name in FEATURES if name in selected_features]
        and len(selected_features) == 10
    )
    assert {"med_inc", "latitude"} < set(selected_features)
    assert reduced.test_rmse < linear.rmse(test)
