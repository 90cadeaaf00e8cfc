"""End-to-end workflow tests for the Python API and the CLI."""

import random
import time

import pandas as pd
import pytest
from tabreg.cli import main
from tabreg.housing import CSV_COLUMNS, HOUSING
from tabreg.jobs import JOBS
from tabreg.operators.forest_training import ForestParams
from tabreg.runtime import local_frame
from tabreg.sources.tables import read_blocks
from tabreg.workflow import run_workflow, stage_as_csv
from tests import made_up
from tests.brute_force import (
    LABEL,
    assert_rows,
    metrics,
    read_report,
)

MODELS = ("linear", "forest", "tuned")
SMALL_FOREST_ARGS = [
    "--trees",
    "3",
    "--depth",
    "2",
    "--try-trees",
    "5",
    "--try-depth",
    "1",
    "6",
]


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def test_rerun_overwrites_all_outputs_with_empty_test_split(spark, tmp_path):
    def run(name, ids):
        data_dir = made_up.write_tables(
            tmp_path / name, {"block_groups": made_up.make_blocks(ids)}
        )
        blocks_df = read_blocks(spark, data_dir)
        params = ForestParams(num_trees=2, max_depth=1)
        return run_workflow(blocks_df, HOUSING, f"{tmp_path}/out", params, [params])

    run("first", range(300))
    result = run("second", made_up.ids_for_split("train", 20))
    leaderboard = result.leaderboard.select(
        "model_name", "status", "n_test", "test_rmse"
    )
    assert_rows(leaderboard, [(name, "ok", 0, None) for name in MODELS])
    assert_rows(
        result.summary.select("n_train", "n_test", "rmse_gain_pct"), [(20, 0, None)]
    )
    assert list(read_report(tmp_path / "out/reports/comparison").is_best) == [
        True,
        False,
    ]
    assert len(read_csv_folder(tmp_path / "out/staged")) == 20
    assert read_csv_folder(tmp_path / "out/samples/tuned").empty


def test_staging_preserves_numeric_strings(spark, tmp_path):
    rows = [("007", "two\nlines", 1.5), ("1e3", None, None)]
    df = local_frame(spark, rows, "id string, note string, x double")
    staged_df = stage_as_csv(df, str(tmp_path))
    assert_rows(staged_df, rows)
    assert read_report(tmp_path / "reports/shape").values.tolist() == [[2, 3]]
    staged_df.unpersist()


@pytest.mark.usefixtures("spark")
def test_cli_trains_and_scores_housing_file_without_ids(tmp_path, capsys):
    rng = random.Random(8)
    pdf = pd.DataFrame(
        [made_up.measures(rng).values() for _ in range(400)], columns=CSV_COLUMNS
    )
    pdf.to_csv(tmp_path / "in.csv", index=False)
    main(
        [
            "train",
            f"{tmp_path}/in.csv",
            f"{tmp_path}/out",
            "--housing",
            *SMALL_FOREST_ARGS,
        ]
    )
    assert "tuned" in capsys.readouterr().out

    model_path = f"{tmp_path}/out/models/tuned"
    main(["score", model_path, f"{tmp_path}/in.csv", f"{tmp_path}/out", "--housing"])
    scores = read_csv_folder(tmp_path / "out/scores")
    assert len(scores) == 400
    assert metrics(scores[LABEL], scores.prediction)[2] > 0.7


@pytest.mark.usefixtures("spark")
def test_cli_accepts_any_numeric_table(tmp_path, capsys):
    rows = [(f"car {i}", i % 17, i % 5, "n/a", i % 17 * 2 + i % 5) for i in range(300)]
    pdf = pd.DataFrame(
        rows, columns=["car id", "engine.size", "n doors", "note", "list.price"]
    )
    pdf.to_parquet(tmp_path / "cars.parquet")
    command = [
        "train",
        f"{tmp_path}/cars.parquet",
        f"{tmp_path}/out",
        "--format",
        "parquet",
    ]
    command += ["--label", "list.price", "--key", "car id", *SMALL_FOREST_ARGS]
    with pytest.raises(SystemExit):
        main(command)
    assert "note is string, not numeric" in capsys.readouterr().err

    main([*command, "--ignore", "note"])
    leaderboard = read_report(tmp_path / "out/reports/leaderboard")
    assert list(leaderboard.status) == ["ok"] * 3
    assert leaderboard.test_r2[0] > 0.99


def test_cli_writes_job_result(spark, small_dir, tmp_path):
    main(["job", "leaderboard", small_dir, "--output", str(tmp_path)])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert result_df.count() == len(read_csv_folder(tmp_path / "leaderboard")) > 0


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


FITTING_JOBS = [name for name, job in JOBS.items() if hasattr(job, "__wrapped__")]


@pytest.mark.parametrize(
    "name", [*FITTING_JOBS, "learning_curve", "monthly_retrain_backtest"]
)
def test_job_returns_no_rows_without_training_data(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
