"""What jobs that fit a model have in common."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabreg.errors import NoTrainingRows
from tabreg.runtime import local_frame

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def doubles(*names: str) -> str:
    """A schema of double columns."""
    return ", ".join(f"{name} double" for name in names)


def doubles_schema(*schema_parts: str) -> Callable[[Job], Job]:
    """Declare a job's columns, so that with nothing to fit on it can return them without rows."""
    schema = ", ".join(schema_parts)

    def decorate(job: Job) -> Job:
        @wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs).select(
                    *StructType.fromDDL(schema).names
                )
            except NoTrainingRows as reason:
                log.warning("%s has no result: %s", job.__name__, reason)
                return local_frame(spark, [], schema)

        return run

    return decorate
