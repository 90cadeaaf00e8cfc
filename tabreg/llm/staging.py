"""Materialize intermediate results for jobs that shuffle a corpus several times."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabreg.runtime import write_through

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and let Spark clean up its shuffle files.

    Downstream steps read the materialized rows, which survive executor loss.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_through(df)


@contextmanager
def spooled(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on executor disks within a `with` block. Lost partitions are recomputed."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist(blocking=True)
