"""Splits, folds and samples. With a key, they are shuffle-free and independent of partitioning."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from tabreg.functions import sql_text
from tabreg.functions.draws import SEED, in_hash_sample, choose_by_hash
from tabreg.operators.features import require_columns, require_absent_columns

TRAIN, TEST = "train", "test"
CONTENT_KEY = "row_hash"

_COPIES_PER_RUN = 1000


def with_content_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `row_hash`, a hash of the given numeric columns, as the key for a table without one.

    Duplicate rows then always land in the same split. Whether a column is inferred as an integer
    type depends on the other rows, so all values are hashed as doubles.
    """
    require_columns(df, columns)
    require_absent_columns(df, CONTENT_KEY)
    value_exprs = (expr(sql_text.as_double(name)) for name in columns)
    return df.withColumn(CONTENT_KEY, xxhash64(*value_exprs))


def split_rows(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = SEED,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `split` column of 'train' or 'test', approximately in proportion to `weights`.

    Without a key, all columns are hashed, so duplicate rows always land in the same split.
    """
    if min(weights) < 0 or not sum(weights) > 0:
        raise ValueError(f"weights must not be negative, nor all zero: {weights}")
    require_absent_columns(df, "split")
    thresholds = [weights[0] / sum(weights)]
    split = choose_by_hash(key or df.columns, (TRAIN, TEST), thresholds, "split", seed)
    return df.withColumn("split", split)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `split` is 'train'."""
    return df.filter(col("split") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `split` is 'test'."""
    return df.filter(col("split") == TEST)


def assign_folds(
    df: DataFrame, key: Sequence[str], folds: int = 2, seed: int = SEED
) -> DataFrame:
    """Add a 0-based `fold` column. A coarser key, such as a region, holds out whole groups."""
    if folds < 2:
        raise ValueError(f"validation needs at least two folds, not {folds}")
    require_absent_columns(df, "fold")
    thresholds = [fold / folds for fold in range(1, folds)]
    return df.withColumn(
        "fold", choose_by_hash(key, range(folds), thresholds, "fold", seed)
    )


def sample_rows(
    df: DataFrame, fraction: float, seed: int = SEED, key: Sequence[str] | None = None
) -> DataFrame:
    """Sample approximately `fraction` of the rows without replacement.

    With a key, each sample is a subset of every larger one. Without a key, this uses
    `DataFrame.sample`, which is reproducible only if partitioning and row order stay the same.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(in_hash_sample(key, fraction, "sample", seed))


def materialize(
    df: DataFrame,
    key: Sequence[str],
    partitions: int = 8,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> DataFrame:
    """Repartition deterministically and persist for reuse. The caller must unpersist the result."""
    return repartition_deterministically(df, key, partitions).persist(storage_level)


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], partitions: int
) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the data.

    Seeded estimators sample by partition and position, so this makes them reproducible even
    when a lost partition is recomputed. All columns are hashed to avoid skew from hot keys, and
    identical rows are counted and then distributed in chunks.
    """
    columns = [sql_text.name(name) for name in dict.fromkeys([*key, *df.columns])]
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_left", expr(f"explode(sequence(_copies, 1, -{_COPIES_PER_RUN}))"))
        .repartition(partitions, *columns, "_left")
        .sortWithinPartitions(*columns)
        .withColumn(
            "_copy", expr(f"explode(sequence(1, least(_left, {_COPIES_PER_RUN})))")
        )
        .select(*map(sql_text.name, df.columns))
    )
