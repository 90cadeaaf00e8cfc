"""Path utilities built on the Hadoop FileSystem API, so that any storage scheme works."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List paths under `directory` that match `pattern`; empty if the directory doesn't exist."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)
