"""Test each linear job against a row-level gradient descent or least squares reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabreg import TableSpec
from tabreg.dataset import Dataset
from tabreg.housing import HOUSING
from tabreg.operators import linear_family
from tabreg.operators.linear import coefficient_table
from tabreg.plans import exchange, line_items, shared_sql, training, validation
from tabreg.plans.exchange_sql import INGEST_CSV_FILES_SQL
from tabreg.sources.models import load_model
from tabreg.sources.tables import read_blocks
from tabreg.streaming import monitoring
from tabreg.workflow import train_linear
from tests import made_up
from tests.brute_force import (
    FEATURES,
    LABEL,
    ElasticNet,
    assert_rows,
    split_train_test,
    usable_blocks,
    usable_readings,
)
from tests.compare import run_sql


def test_coefficients(spark, data_dir):
    pdf = usable_blocks(data_dir)
    expected = ElasticNet(split_train_test(pdf)[0]).terms(pdf)
    assert_rows(training.linear_coefficients(spark, data_dir), expected)


def test_train_linear_converges_to_reference_coefficients(spark, data_dir):
    pdf = usable_blocks(data_dir)
    model = train_linear(Dataset(read_blocks(spark, data_dir), HOUSING))
    expected = ElasticNet(split_train_test(pdf)[0]).terms(pdf)
    assert_rows(coefficient_table(spark, model, FEATURES), expected, tolerance=1e-4)


def test_predictions(spark, data_dir):
    pdf = usable_blocks(data_dir)
    expected = zip(
        pdf.block_id,
        pdf.split,
        pdf[LABEL],
        ElasticNet(split_train_test(pdf)[0]).predict(pdf),
    )
    assert_rows(training.linear_predictions(spark, data_dir), expected)


def test_regularization_path(spark, odd_dir):
    pdf = usable_blocks(odd_dir)
    expected = [
        (penalty, *term)
        for penalty in (1.0, 0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
        for term in ElasticNet(split_train_test(pdf)[0], penalty).terms(pdf)
    ]
    assert_rows(validation.regularization_path(spark, odd_dir), expected)


def test_forward_selection(spark, data_dir):
    train, test = split_train_test(usable_blocks(data_dir).assign(one=1.0))

    def compute_mse(features):
        columns = ["one", *features]
        weights = np.linalg.lstsq(train[columns], train[LABEL])[0]
        return [
            np.mean((pdf[columns] @ weights - pdf[LABEL]) ** 2) for pdf in (train, test)
        ]

    selected, expected = [], []
    while len(selected) < 10:
        mses = {
            name: compute_mse([*selected, name])[0]
            for name in FEATURES
            if name not in selected
        }
        if compute_mse(selected)[0] - min(mses.values()) <= 1e-9:
            break
        selected.append(
            next(name for name in mses if mses[name] <= min(mses.values()) + 1e-9)
        )
        expected.append((len(selected), selected[-1], *np.sqrt(compute_mse(selected))))
    assert_rows(validation.forward_feature_selection(spark, data_dir), expected)


@pytest.mark.usefixtures("many_partitions")
def test_one_model_per_county(spark, data_dir):
    pdf = usable_blocks(data_dir)
    global_model = ElasticNet(split_train_test(pdf)[0])
    expected = []
    for county_id, county_pdf in pdf.groupby("county_id"):
        train, test = split_train_test(county_pdf)
        if len(train) >= 30:
            model = ElasticNet(train)
            rmses = model.rmse(train), model.rmse(test), global_model.rmse(test)
            expected.append((int(county_id), len(train), len(test), *rmses))
    assert expected
    assert_rows(validation.county_linear_models(spark, data_dir), expected)


def test_monthly_backtest(spark, data_dir):
    pdf, expected = usable_readings(data_dir), []
    for month in sorted(set(pdf.month))[1:]:
        train = pdf[pdf.month < month]
        test = pdf[pdf.month == month]
        expected.append(
            (month, len(train), len(test), *ElasticNet(train).metrics(test))
        )
    assert_rows(validation.monthly_retrain_backtest(spark, data_dir), expected)


def test_streaming_refit(spark, data_dir):
    pdf = usable_readings(data_dir)
    expected = [(*term, len(pdf)) for term in ElasticNet(pdf).terms(pdf)]
    assert_rows(monitoring.stream_linear_refit(spark, data_dir), expected)


def test_regression_on_lineitem_schema(spark, data_dir):
    features = ["l_quantity", "l_discount", "l_tax"]
    label = "l_extendedprice"
    split_expr = (
        f"IF({shared_sql.draw('split', 'l_orderkey')} < 0.8, 'train', 'test') AS split"
    )
    is_finite = shared_sql.finite(", ".join([*features, label]))
    pdf = run_sql(
        data_dir, f"SELECT *, {split_expr} FROM lineitem WHERE {is_finite}"
    ).to_pandas()
    model = ElasticNet(split_train_test(pdf)[0], features=features, label=label)
    expected = [
        (name, len(group), *model.metrics(group))
        for name, group in pdf.groupby("split")
    ]
    assert_rows(line_items.lineitem_regression(spark, data_dir), expected)


def test_trains_and_saves_model_from_csv_files(spark, odd_dir, tmp_path):
    split_hash = shared_sql.draw("split", "file_id || ':' || line_no")
    accepted = shared_sql.with_derived_features(f"({INGEST_CSV_FILES_SQL})")
    sql = f"SELECT *, IF({split_hash} < 0.8, 'train', 'test') AS split FROM ({accepted}) WHERE usable"
    pdf = run_sql(odd_dir, sql).to_pandas()
    model = ElasticNet(split_train_test(pdf)[0])
    expected = [
        (name, len(group), *model.metrics(group))
        for name, group in pdf.groupby("split")
    ]
    assert_rows(
        exchange.train_from_csv_files(spark, odd_dir, str(tmp_path)), expected, 1e-4
    )

    raw_df = spark.createDataFrame(pdf[["file_id", "line_no", *HOUSING.inputs]])
    scored_df = load_model(f"{tmp_path}/models/linear").transform(raw_df)
    predictions = zip(pdf.file_id, pdf.line_no, model.predict(pdf))
    assert_rows(scored_df.select("file_id", "line_no", "prediction"), predictions, 1e-4)


DEGENERATE_DATASETS = {
    "constant label": made_up.make_blocks(range(60), med_house_val=0.1),
    "label of zero": made_up.make_blocks(range(60), med_house_val=0.0),
    "constant features": made_up.make_blocks(
        range(60), house_age=0.1, ave_rooms=0.7, ave_bedrms=0.3
    ),
    "one train row": made_up.make_blocks(
        made_up.ids_for_split("train", 1) + made_up.ids_for_split("test", 3)
    ),
    "fewer rows than features": made_up.make_blocks(made_up.ids_for_split("train", 5)),
}


@pytest.mark.parametrize("case", DEGENERATE_DATASETS)
def test_degenerate_datasets(spark, tmp_path, case):
    data_dir = made_up.write_tables(
        tmp_path, {"block_groups": DEGENERATE_DATASETS[case]}
    )
    pdf = usable_blocks(data_dir)
    expected = ElasticNet(split_train_test(pdf)[0]).terms(pdf)
    assert_rows(training.linear_coefficients(spark, data_dir), expected)
    model = train_linear(Dataset(read_blocks(spark, data_dir), HOUSING))
    assert_rows(coefficient_table(spark, model, FEATURES), expected, tolerance=1e-4)


def test_solver_scales_to_500_features(spark):
    rng = np.random.default_rng(1)
    features = [f"x{i}" for i in range(500)]
    pdf = pd.DataFrame(rng.normal(size=(1500, 500)), columns=features)
    pdf = pdf.assign(y=pdf.to_numpy() @ rng.normal(size=500), id=range(1500))
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(2)
    spec = TableSpec(("id",), "y", tuple(features))
    scored_df = linear_family.solve_linear(df, spec).transform(df)
    expected = ElasticNet(pdf, features=features, label="y").predict(pdf)
    assert_rows(scored_df.select("id", "prediction"), zip(pdf.id, expected))


def test_backtest_scales_to_1000_periods(spark):
    rng = np.random.default_rng(2)
    features = [f"x{i}" for i in range(13)]
    pdf = pd.DataFrame(rng.normal(size=(5000, 13)), columns=features)
    pdf = pdf.assign(y=pdf.x0 + rng.normal(size=5000), day=np.arange(5000) // 5)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    report = linear_family.backtest(
        df, TableSpec(("day",), "y", tuple(features)), "day"
    ).toPandas()
    assert sorted(report.day) == list(range(1, 1000))
    for day in (20, 500, 999):
        model = ElasticNet(pdf[pdf.day < day], features=features, label="y")
        expected = model.rmse(pdf[pdf.day == day])
        assert report.rmse[report.day == day].item() == pytest.approx(expected)
