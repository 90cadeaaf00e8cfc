"""Tests for feature derivation, validation, scaling and splitting on small inputs with known results."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tabreg import SchemaError, TableSpec
from tabreg.dataset import Dataset
from tabreg.housing import HOUSING
from tabreg.operators import features, sampling
from tabreg.plans import preparation
from tabreg.runtime import local_frame
from tabreg.sources.models import load_model
from tabreg.sources.tables import read_blocks
from tests.brute_force import assert_rows, read_report, split_train_test, usable_blocks
from tests.made_up import INF, NAN, draw


@pytest.mark.parametrize("digits", [0, 2, 4])
def test_ratio_rounds_shortest_decimal_repr_half_away_from_zero(spark, digits):
    rng = random.Random(digits)
    ties = [
        (rng.randrange(10 ** rng.randint(1, 17)) + 0.5) / 10**digits
        for _ in range(2000)
    ]
    values = np.concatenate(
        [ties, np.nextafter(ties, 0), np.nextafter(ties, INF), [1.005, 1e-300]]
    )
    values = [*values.tolist(), *(-values).tolist(), 1e300]
    df = local_frame(spark, ((value, 1.0) for value in values), "a double, b double")
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    unit = Decimal(10) ** -digits
    for a, _, rounded in features.ratio_features(
        df, {"r": ("a", "b", digits)}
    ).collect():
        assert rounded == float(Decimal(repr(a)).quantize(unit, context=context)), a


def test_undefined_ratio_is_null(spark):
    pairs = [
        (1.0, 0.0),
        (1.0, -0.0),
        (None, 1.0),
        (NAN, 1.0),
        (1.0, INF),
        (1e300, 1e-300),
    ]
    df = local_frame(spark, pairs, "a double, b double")
    ratios_df = features.ratio_features(df, {"r": ("a", "b", 2)})
    assert [row.r for row in ratios_df.collect()] == [None] * len(pairs)


def test_distance_is_euclidean(spark):
    df = local_frame(spark, [(13, -16), (None, 0)], "lat int, lon int")
    distances_df = features.distance_feature(df, "lat", "lon", center=(10, -20))
    assert_rows(distances_df, [(13, -16, 5.0), (None, 0, None)])


def test_schema_error_lists_all_invalid_columns(spark):
    df = local_frame(spark, [], "id bigint, size double, note string")
    with pytest.raises(
        SchemaError, match="price is missing; note is string, not numeric"
    ):
        features.select_features(df, "price", ["id"])
    with pytest.raises(SchemaError, match="med_inc is missing"):
        Dataset(df, HOUSING)


def test_select_features_returns_remaining_columns_in_schema_order(spark):
    df = local_frame(
        spark, [], "b int, id string, y double, note string, a decimal(5, 2)"
    )
    assert features.select_features(df, "y", ["id"], ignore=["note"]).features == (
        "b",
        "a",
    )


def test_table_spec_rejects_column_with_multiple_roles():
    with pytest.raises(ValueError, match="only one role"):
        TableSpec(key=("id",), label="y", inputs=("x", "y"))


def test_drop_invalid_rows_removes_null_and_nan_but_keeps_infinity(spark):
    df = local_frame(spark, enumerate([1.0, None, NAN, INF]), "id int, x double")
    assert_rows(features.drop_invalid_rows(df, ["x"]), [(0, 1.0), (3, INF)])


def test_standardize_uses_sample_stddev_and_zeroes_constant_columns(spark):
    df = local_frame(spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, k double")
    scaled_df = features.standardize(features.assemble_features(df, ["x", "k"]))
    unpacked_df = features.unpack_features(scaled_df, ["x", "k"]).select("x", "k")
    assert_rows(unpacked_df, [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)], tolerance=1e-12)


def test_key_hash_determines_assignment_with_custom_weights_and_folds(spark):
    df = sampling.split_rows(spark.range(-50, 300).repartition(5), (3, 1), key=["id"])
    expected = [
        (i, "train" if draw("split", i) < 0.75 else "test", int(draw("fold", i) * 5))
        for i in range(-50, 300)
    ]
    assert_rows(sampling.assign_folds(df, ["id"], folds=5), expected)


def test_duplicate_rows_get_same_split_without_key(spark):
    df = sampling.split_rows(spark.range(600).select((col("id") % 50).alias("x")))
    assert df.distinct().count() == 50
    assert df.select("split").distinct().count() == 2


def test_smaller_samples_are_subsets_of_larger_samples(spark):
    empty_sample, small_sample, large_sample, full_sample = (
        {
            row.id
            for row in sampling.sample_rows(
                spark.range(500), fraction, key=["id"]
            ).collect()
        }
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert (
        set()
        == empty_sample
        < small_sample
        < large_sample
        < full_sample
        == set(range(500))
    )


def test_materialize_partitions_by_content_and_spreads_hot_key(spark):
    def get_partition_assignments(df):
        cached_df = sampling.materialize(
            df.withColumn("key", lit(1)), ["key"], partitions=4
        )
        rows = cached_df.select("id", spark_partition_id()).collect()
        cached_df.unpersist()
        return list(map(tuple, rows))

    assignments = get_partition_assignments(spark.range(400, numPartitions=2))
    assert assignments == get_partition_assignments(
        spark.range(399, -1, -1, numPartitions=7)
    )
    assert np.bincount([partition for _, partition in assignments]).max() < 150


def test_prepare_train_test_saves_splits_reports_and_preprocessor(
    spark, odd_dir, tmp_path
):
    preparation.prepare_train_test(spark, odd_dir, str(tmp_path))
    train, test = split_train_test(usable_blocks(odd_dir))
    sizes = read_report(tmp_path / "reports/split_sizes").iloc[0]
    assert (sizes.n_features, sizes.n_train, sizes.n_test) == (
        13,
        len(train),
        len(test),
    )
    assert len(read_report(tmp_path / "reports/column_statistics")) == 9

    saved_df = spark.read.parquet(f"{tmp_path}/sets").select("block_id", "features")
    recomputed_df = load_model(f"{tmp_path}/models/preprocessor").transform(
        read_blocks(spark, odd_dir)
    )
    assert saved_df.count() == len(train) + len(test)
    assert set(saved_df.collect()) <= set(
        recomputed_df.select(*saved_df.columns).collect()
    )
