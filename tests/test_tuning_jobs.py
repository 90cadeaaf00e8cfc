"""Tests for the full grid search jobs, on datasets large enough to evaluate accuracy."""

import json

import pytest
from tabreg.plans import validation
from tabreg.sources.tables import read_blocks
from tests.brute_force import ElasticNet, metrics, split_train_test, usable_blocks


@pytest.fixture(scope="module")
def split(medium_dir):
    return split_train_test(usable_blocks(medium_dir))


@pytest.fixture(scope="module")
def linear_rmse(split):
    return ElasticNet(split[0]).rmse(split[1])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a shared directory so that later jobs resume from the first job's grid search."""
    return tmp_path_factory.mktemp("tuning")


def test_refit_on_top_ten_features_outperforms_linear_baseline(
    spark, medium_dir, linear_rmse
):
    refits = validation.refit_on_top_features(spark, medium_dir).collect()
    assert len(refits) == 2 and all(
        row.test_rmse <= 0.85 * linear_rmse for row in refits
    )
