"""Jobs that ingest CSV deliveries and the feed, and export predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabreg.dataset import Dataset
from tabreg.functions.dates import utc_month
from tabreg.housing import CSV_COLUMNS, HOUSING, READING_ORDER
from tabreg.operators.evaluation import LINEAR, METRICS, evaluate_models
from tabreg.operators.features import derive
from tabreg.operators.revisions import upsert_revisions
from tabreg.plans.results import doubles, doubles_schema
from tabreg.runtime import scratch_path
from tabreg.sources import deliveries, tables
from tabreg.sources.csv_files import read_csv, write_csv
from tabreg.sources.models import chain_stages, save_model
from tabreg.sources.versions import VersionedTable
from tabreg.workflow import train_linear


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files in `csv_lines` into a typed table and quarantine malformed lines."""
    lines = tables.read_table(spark, data_dir, "csv_lines")
    return deliveries.ingest_lines(
        lines, CSV_COLUMNS, output_dir or scratch_path(spark, "ingest")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to identify columns that can't be used as features."""
    return deliveries.infer_schemas(tables.read_table(spark, data_dir, "csv_lines"))


@doubles_schema("split string, n bigint", doubles(*METRICS))
def train_from_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate a linear model on CSV files. Rows are keyed by file and line."""
    output_dir = output_dir or scratch_path(spark, "ingest")
    spec = replace(HOUSING, key=deliveries.LINE_KEY)
    dataset = Dataset(ingest_csv_files(spark, data_dir, output_dir), spec)
    model = train_linear(dataset)
    save_model(
        chain_stages(dataset.preprocessor, model), f"{output_dir}/models/{LINEAR}"
    )
    return evaluate_models({LINEAR: model}, dataset.scaled, spec.label)


def export_scored_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scored feed as CSV partitioned by month, then read it back.

    Timestamps and remarks are preserved.
    """
    path = f"{output_dir or scratch_path(spark, 'export')}/scored_feed"
    readings = tables.deduplicate_feed(tables.read_feed(spark, data_dir))
    scored_df = tables.read_stored_forest(spark, data_dir).transform(
        derive(readings, HOUSING.derived)
    )
    month = utc_month("received_at").alias("received_month")
    export_df = scored_df.select(
        "record_id", "block_id", month, "received_at", "prediction", "remark"
    )
    write_csv(export_df, path, partition_by=["received_month"])
    return read_csv(spark, path, export_df.schema, multiline=True).select(
        *export_df.columns
    )


def merge_feed_into_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each block's latest reading and latest known label into the training table.

    Writes the snapshot to `blocks` as version 0 and the merged result as version 1. An interrupted
    run leaves the last complete version readable, and a rerun rewrites the same two versions.
    """
    snapshot_df = tables.read_blocks(spark, data_dir).withColumns(
        {"record_id": lit(None).cast("bigint"), "outcome": lit("kept")}
    )
    path = f"{output_dir or scratch_path(spark, 'merge')}/blocks"
    target = VersionedTable(spark, path, snapshot_df.schema.toDDL())
    target.write(snapshot_df, 0)
    feed_df = tables.read_feed(spark, data_dir)
    merged_df = upsert_revisions(
        target.read([0]),
        feed_df,
        HOUSING.key,
        READING_ORDER,
        HOUSING.label,
        "record_id",
    )
    target.write(merged_df, 1)
    return target.read([1])
