"""Utilities that use the caller's Spark session. This module never creates or stops a session."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tabreg.functions import sql_text

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_REPORT_ROWS = 100_000

_fixed_folders: ContextVar[Iterator[str] | None] = ContextVar(
    "fixed_folders", default=None
)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new scratch path under `spark.checkpoint.dir`, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    if fixed_dirs := _fixed_folders.get():
        return f"{next(fixed_dirs)}-{name}"
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabreg-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tabreg/{sc.applicationId}/{name}-{uuid.uuid4().hex}"


@contextmanager
def reusing_scratch(folder: str) -> Iterator[None]:
    """Use sequentially numbered scratch paths under `folder` within a `with` block.

    Repeated runs, such as micro-batches, then overwrite the previous run's staging data.
    """
    token = _fixed_folders.set(f"{folder}/{index}" for index in count())
    try:
        yield
    finally:
        _fixed_folders.reset(token)


def write_through(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to Parquet, overwriting any existing table, and read it back.

    This truncates the lineage and keeps the rows stable even if executors are lost. `path`
    defaults to a new scratch directory.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "stage")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block, preserving its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_report(report: DataFrame) -> pa.Table:
    """Collect a report to the driver, raising `ValueError` if it exceeds `MAX_REPORT_ROWS`."""
    table = report.limit(MAX_REPORT_ROWS + 1).toArrow()
    if table.num_rows > MAX_REPORT_ROWS:
        raise ValueError(f"not a small report: it has more than {MAX_REPORT_ROWS} rows")
    return table


def materialize_report(report: DataFrame) -> DataFrame:
    """Materialize a small report so that downstream consumers don't recompute it."""
    return report.sparkSession.createDataFrame(collect_report(report), report.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is small enough.

    Otherwise, hint a sort-merge join, where adaptive query execution handles skewed keys.
    """
    staged = write_through(df)
    return broadcast(staged) if fits_broadcast(staged) else staged.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within `MAX_BROADCAST_BYTES`."""
    row_bytes = sql_text.total(list(map(_cell_bytes, df.schema)))
    return (
        df.selectExpr(f"sum({row_bytes})").collect()[0][0] or 0
    ) <= MAX_BROADCAST_BYTES


def _cell_bytes(field: StructField) -> str:
    """Return SQL that conservatively estimates the in-memory size of a column value."""
    if isinstance(field.dataType, NumericType):
        return "16L"
    # Arrays and structs are measured as strings, which are several times more compact.
    factor = 1 if isinstance(field.dataType, StringType) else 4
    return f"16L + {factor}L * coalesce(octet_length(string({sql_text.name(field.name)})), 0)"


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that.

    The shuffle only pays off before expensive per-row work. Large tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently to reduce idle time."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
