"""Train a regression model on a table, score rows with it, or run one of the housing jobs."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabreg.errors import NoTrainingRows, SchemaError
from tabreg.housing import CSV_COLUMNS, HOUSING
from tabreg.jobs import JOBS
from tabreg.operators.evaluation import predict
from tabreg.operators.features import select_features
from tabreg.operators.forest_training import ForestParams, TrainingLayout
from tabreg.operators.sampling import CONTENT_KEY, with_content_key
from tabreg.operators.tuning import DEPTHS, TREE_COUNTS, parameter_grid
from tabreg.runtime import write_through
from tabreg.sources.csv_files import read_csv, write_csv
from tabreg.sources.models import load_model
from tabreg.spec import TableSpec
from tabreg.workflow import run_workflow


def _read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the input table. With `--housing`, map source headers to canonical column names."""
    is_csv = args.format == "csv"
    df = read_csv(spark, args.input) if is_csv else spark.read.parquet(args.input)
    return df.withColumnsRenamed(CSV_COLUMNS) if args.housing else df


def _resolve_table_spec(
    df: DataFrame, args: argparse.Namespace
) -> tuple[DataFrame, TableSpec]:
    """Return the keyed DataFrame and its table spec.

    Without `--key`, rows are keyed by content so duplicates never leak across the train/test split.
    """
    key = tuple(args.key or [CONTENT_KEY])
    if not args.key:
        df = with_content_key(df, HOUSING.measures if args.housing else df.columns)
    if args.housing:
        return df, replace(HOUSING, key=key)
    return df, select_features(df, args.label, key)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    df, spec = _resolve_table_spec(_read_input(spark, args).drop(*args.ignore), args)
    base_params = ForestParams(args.trees, args.depth)
    grid = parameter_grid(args.try_trees, args.try_depth)
    sizes = args.rows_per_partition, args.trees_per_fit, args.max_rows_per_partition
    layout = TrainingLayout(*sizes, args.max_mllib_rows)
    run_workflow(df, spec, args.output, base_params, grid, layout).leaderboard.show(
        truncate=False
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    write = write_csv if args.format == "csv" else write_through
    write(
        predict(load_model(args.model), _read_input(spark, args)),
        f"{args.output}/scores",
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    if not args.output:
        job(spark, args.data_dir).show(truncate=False)
        return
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        args.data_dir,
        **({"output_dir": args.output} if takes_output_dir else {}),
    )
    write_through(result, f"{args.output}/result").show(truncate=False)


def _add_train(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="a file or folder with the table to learn from")
    parser.add_argument("output", help="the folder for reports and models")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--housing", action="store_true", help="use the house-value features"
    )
    target.add_argument("--label", help="predict this column from all the others")
    parser.add_argument("--key", nargs="+", help="the columns that identify a row")
    parser.add_argument(
        "--ignore", nargs="+", default=[], help="columns that aren't features"
    )
    parser.add_argument("--trees", type=int, default=ForestParams.num_trees)
    parser.add_argument("--depth", type=int, default=ForestParams.max_depth)
    parser.add_argument("--try-trees", type=int, nargs="+", default=TREE_COUNTS)
    parser.add_argument("--try-depth", type=int, nargs="+", default=DEPTHS)
    parser.add_argument(
        "--rows-per-partition", type=int, default=TrainingLayout.rows_per_partition
    )
    parser.add_argument(
        "--max-rows-per-partition",
        type=int,
        default=TrainingLayout.max_rows_per_partition,
    )
    parser.add_argument(
        "--trees-per-fit", type=int, default=TrainingLayout.trees_per_fit
    )
    parser.add_argument(
        "--max-mllib-rows", type=int, default=TrainingLayout.max_mllib_rows
    )
    parser.set_defaults(run=_train)


def _add_score(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("model", help="a saved model's folder")
    parser.add_argument("input", help="a file or folder with raw rows")
    parser.add_argument("output", help="the folder that gets the table `scores`")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument(
        "--housing", action="store_true", help="accept headers such as MedInc"
    )
    parser.set_defaults(run=_score)


def _add_jobs(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="the folder with the tables")
        job_parser.add_argument(
            "--output", help="keep what the job writes, and its `result`, here"
        )
    parser.set_defaults(run=_run_job)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(prog="tabreg", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=["spark.ui.enabled=false"],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_train(
        commands.add_parser("train", help="prepare, explore, train, tune and save")
    )
    _add_score(
        commands.add_parser("score", help="append a saved model's prediction to rows")
    )
    _add_jobs(
        commands.add_parser("job", help="run one job on a folder of housing tables")
    )
    args = parser.parse_args(argv)

    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.builder.config(map=settings).getOrCreate()
    try:
        args.run(spark, args)
    except (SchemaError, NoTrainingRows) as exc:
        parser.exit(1, f"tabreg: {exc}\n")
