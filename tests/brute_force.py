"""Naive reference implementations of logic SQL can't express, independent of the operators."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa

from tabreg.housing import HOUSING
from tabreg.plans import shared_sql
from tests.compare import assert_same_rows, run_sql

FEATURES = list(HOUSING.features)
LABEL = HOUSING.label


def usable_blocks(data_dir):
    """Return a pandas DataFrame of usable blocks with features, split, folds and sampling value."""
    sampling_cols = f"""{shared_sql.draw("fold")} >= 0.5 AS fold, {shared_sql.draw("sample")} AS drawn,
        {shared_sql.draw("fold", "county_id")} >= 0.5 AS county_fold"""
    sql = f"WITH {shared_sql.BLOCKS} SELECT *, {sampling_cols} FROM blocks WHERE usable ORDER BY block_id"
    return run_sql(data_dir, sql).to_pandas()


def scorable_readings(data_dir):
    """Return the distinct scorable readings with their features and month of arrival."""
    month_col = f"strftime({shared_sql.utc('received_at')}, '%Y-%m') AS month"
    sql = (
        f"WITH {shared_sql.READINGS} SELECT *, {month_col} FROM readings WHERE scorable"
    )
    return run_sql(data_dir, sql).to_pandas()


def usable_readings(data_dir):
    """Return the scorable readings that have a label."""
    return scorable_readings(data_dir).query("usable")


def split_train_test(rows):
    """Return the train rows and the test rows."""
    return rows[rows.split == "train"], rows[rows.split == "test"]


class ElasticNet:
    """Elastic net fitted by proximal gradient descent (soft thresholding) until convergence."""

    def __init__(
        self, rows, reg_param=0.01, l1_ratio=0.5, features=FEATURES, label=LABEL
    ):
        self.features, self.label = features, label
        x = rows[features].to_numpy()
        y = rows[label].to_numpy()
        x_std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
        z = (x - x.mean(axis=0)) / x_std
        gram = z.T @ z / len(y)
        label_cov = z.T @ (y - y.mean()) / len(y)
        step_size = 1 / max(np.linalg.norm(gram, 2), 1)
        weights = np.zeros(len(features))
        max_delta = np.ptp(y)
        while max_delta > 1e-13 * y.std():
            unpenalized = weights + step_size * (label_cov - gram @ weights)
            new_weights = np.sign(unpenalized) * np.maximum(
                np.abs(unpenalized) - step_size * reg_param * l1_ratio, 0
            )
            new_weights /= 1 + step_size * reg_param * (1 - l1_ratio) / y.std()
            weights, max_delta = new_weights, np.abs(new_weights - weights).max()
        self.slopes = weights / x_std
        self.intercept = y.mean() - self.slopes @ x.mean(axis=0)

    def predict(self, rows):
        return rows[self.features].to_numpy() @ self.slopes + self.intercept

    def metrics(self, rows):
        return metrics(rows[self.label], self.predict(rows))

    def rmse(self, rows):
        return self.metrics(rows)[0] if len(rows) else None

    def terms(self, scaler_rows):
        """Return (term, coefficient) pairs for features standardized over `scaler_rows`."""
        coefficients = self.slopes * scaler_rows[self.features].std().fillna(0)
        return [*coefficients.items(), ("intercept", self.predict(scaler_rows).mean())]


def metrics(label, prediction):
    """Return RMSE, MAE and R2."""
    label = np.asarray(label)
    error = label - np.asarray(prediction)
    r2 = 1 - np.mean(error**2) / label.var() if np.ptp(label) else None
    return math.sqrt(np.mean(error**2)), np.mean(np.abs(error)), r2


def predict_forest(nodes, row):
    """Average the predictions of the trees in {(tree_id, node_no): (feature, threshold, value)}."""
    predictions = []
    for tree_id in (tree_id for tree_id, node_no in nodes if node_no == 1):
        node_no = 1
        while True:
            feature, threshold, value = nodes[tree_id, node_no]
            if feature not in row or threshold is None or not math.isfinite(threshold):
                break
            node_no = 2 * node_no + int(row[feature] > threshold)
            if (tree_id, node_no) not in nodes:
                break
        predictions.append(value)
    return sum(predictions) / len(predictions) if predictions else None


def assert_rows(df, expected, tolerance=1e-6):
    """Assert that the DataFrame's rows match the expected tuples, in any order."""
    actual = df.toArrow()
    records = [dict(zip(df.columns, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema), tolerance)


def read_report(report_dir):
    """Read a report with pandas, as a non-Spark consumer would. It must be a single CSV file."""
    (path,) = report_dir.glob("*.csv")
    return pd.read_csv(path, float_precision="round_trip")
