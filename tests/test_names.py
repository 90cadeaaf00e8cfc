"""Collisions with internal column names must leave results unchanged or raise a clear error."""

import pytest

from tabreg import SchemaError, TableSpec, ratio
from tabreg.dataset import Dataset
from tabreg.operators import evaluation, features, sampling
from tabreg.operators.forest import Forest
from tabreg.operators.forest_training import ForestParams, fit_forest
from tabreg.operators.linear_family import cross_validate_elastic_net
from tabreg.workflow import train_models
from tests.compare import assert_same_rows

INTERNAL_COLUMN_NAMES = [
    "fold",
    "split",
    "prediction",
    "features",
    "raw_features",
    "Fold",
    "_label",
]
SPEC = TableSpec(("id",), "y", ("x", "z"))


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(200).selectExpr(
        "id", "id % 13 AS x", "id % 7 AS z", "x + 2 * z AS y"
    )


@pytest.mark.parametrize("name", INTERNAL_COLUMN_NAMES)
def test_rejects_internal_names_for_key_label_and_feature_columns(table, name):
    for column in table.columns:
        renames = {col: name if col == column else col for col in table.columns}
        with pytest.raises(SchemaError, match=name):
            features.select_features(
                table.withColumnsRenamed(renames), renames["y"], [renames["id"]]
            )
    with pytest.raises(SchemaError, match=name):
        TableSpec(("id",), "y", ("x",), (ratio("share", "x", name, 2),))


def test_columns_outside_spec_do_not_affect_metrics(table):
    def compute_metrics(df):
        dataset = Dataset(df, SPEC)
        cv_results = cross_validate_elastic_net(dataset.rows, SPEC, [0.01], [0.5])
        return (
            train_models(dataset, ForestParams(2, 2)).metrics.toArrow(),
            cv_results.toArrow(),
        )

    wide_df = table.selectExpr(
        "*", *(f"id % 2 AS {name}" for name in INTERNAL_COLUMN_NAMES if name != "Fold")
    )
    for actual, expected in zip(compute_metrics(wide_df), compute_metrics(table)):
        assert_same_rows(actual, expected)


def test_operators_raise_if_output_column_exists(table):
    forest = fit_forest(table, SPEC, ForestParams(2, 2))
    cases = [
        ("split", sampling.split_rows),
        ("FOLD", lambda df: sampling.assign_folds(df, ["id"])),
        ("raw_features", lambda df: features.assemble_features(df, ["x"])),
        (
            "features",
            lambda df: features.standardize(features.assemble_features(df, ["x"])),
        ),
        ("prediction", forest.transform),
        ("prediction", Forest(forest.nodes, SPEC.features).transform),
        (
            "prediction",
            lambda df: evaluation.evaluate_models({"a": forest}, df, "prediction"),
        ),
    ]
    for name, operator in cases:
        with pytest.raises(SchemaError, match=name):
            operator(table.withColumnRenamed("y", name))
