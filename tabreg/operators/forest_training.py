"""Train random forests with MLlib, or from packed bins when MLlib's row caching is too expensive.

Both backends use the same algorithm and expose the result as a standard MLlib model, which any
Spark installation can load once it is saved.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabreg.errors import NoTrainingRows
from tabreg.functions import sql_text
from tabreg.functions.draws import SEED
from tabreg.functions.numeric import all_finite
from tabreg.kernels.histograms import TreeGrower
from tabreg.operators.binned_growth import grow_nodes
from tabreg.operators.features import (
    LABEL,
    RAW_FEATURES,
    build_assembler,
    require_columns,
    require_absent_columns,
)
from tabreg.operators.forest import Forest
from tabreg.operators.forest_export import from_mllib, save_as_mllib, to_mllib
from tabreg.operators.sampling import materialize
from tabreg.runtime import heap_bytes, map_concurrently, scratch_path
from tabreg.sources.models import chain_stages, save_model
from tabreg.spec import TableSpec

_MAX_DEPTH = 30
_FEW_PARTITIONS = 4

# Deeper trees are too large to serialize with every task, so node IDs are cached per row instead.
_MAX_SERIALIZED_DEPTH = 10

_HEAP_BYTES_PER_FIT = 2**29
_HEAP_BYTES_PER_LEAF = 2**12
_CACHED_BYTES_PER_CORE = 384 * 2**20


@dataclass(frozen=True, order=True)
class ForestParams:
    """Random forest hyperparameters. `min_rows` is the minimum number of rows per node."""

    num_trees: int = 100
    max_depth: int = 10
    min_rows: int = 1

    def check(self) -> None:
        """Raise `ValueError` if any hyperparameter is out of range."""
        if not 0 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {_MAX_DEPTH}: {self}")
        if self.num_trees < 1 or self.min_rows < 1:
            raise ValueError(f"num_trees and min_rows must be at least 1: {self}")


@dataclass(frozen=True)
class TrainingLayout:
    """Partitioning and parallelism settings. Like the seed, they affect random sampling.

    At each tree level, every task sends one histogram per active node, regardless of its row count.
    `rows_per_partition` is therefore only used to spread a small table over a few tasks. Beyond
    that, partitions grow to `max_rows_per_partition`, if it is larger, before another is added.

    Trees are trained concurrently in groups of `trees_per_fit`, and each group makes its own passes
    over the cached rows. This takes about the same CPU time as a single fit and keeps all cores
    busy when there are few partitions. If one group holds all trees, it is a plain MLlib fit.

    MLlib caches about 200 bytes per row per group. Tables above `max_mllib_rows` are instead cached
    once, at one byte per feature, and all trees are trained from that cache (see `binned_growth`).
    """

    rows_per_partition: int = 30_000
    trees_per_fit: int = 10
    max_rows_per_partition: int = 1_000_000
    max_mllib_rows: int = 250_000

    def __post_init__(self) -> None:
        if (
            min(
                self.rows_per_partition, self.trees_per_fit, self.max_rows_per_partition
            )
            < 1
        ):
            raise ValueError(f"partitions need rows, and fits need trees: {self}")

    def partitions(self, n_rows: int) -> int:
        """Return the number of partitions to use for `n_rows` training rows."""
        max_partitions = max(
            math.ceil(n_rows / self.max_rows_per_partition), _FEW_PARTITIONS
        )
        return min(math.ceil(n_rows / self.rows_per_partition), max_partitions)


class FittedForest(Forest):
    """A forest that also exposes an MLlib `model` over the `raw_features` vector column."""

    model: RandomForestRegressionModel

    def save_behind(self, preprocessor: Transformer, path: str) -> None:
        """Save the preprocessor and `model` as one MLlib pipeline, overwriting any existing one."""
        save_model(chain_stages(preprocessor, self.model), path)


class _BinnedForest(FittedForest):
    """A forest that scores from its node table and builds its MLlib model lazily."""

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str],
        estimator: RandomForestRegressor,
    ) -> None:
        super().__init__(nodes.drop("impurity"), features)
        self._export = nodes, self.features, estimator
        self._model = cache(partial(to_mllib, *self._export))

    @property
    def model(self) -> RandomForestRegressionModel:
        return self._model()

    def save_behind(self, preprocessor: Transformer, path: str) -> None:
        save_as_mllib(preprocessor, *self._export, path)


class _MllibForest(FittedForest):
    """A forest that scores with its MLlib model and builds its node table lazily."""

    def __init__(
        self,
        spark: SparkSession,
        groups: Sequence[RandomForestRegressionModel],
        features: Sequence[str],
    ) -> None:
        super().__init__(partial(node_table, spark, groups, features), features)
        self.model = _merge_forest_models(spark, groups)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        require_absent_columns(dataset, "prediction")
        vectors_df = (
            build_assembler(self.features, "_vector")
            .setHandleInvalid("keep")
            .transform(dataset)
        )
        scored_df = self.model.transform(
            vectors_df, {self.model.featuresCol: "_vector"}
        )
        prediction = when(all_finite(*self.features), col("prediction"))
        return scored_df.withColumn("prediction", prediction).drop("_vector")


def fit_forest(
    train: DataFrame,
    spec: TableSpec,
    params: ForestParams = ForestParams(),
    seed: int = SEED,
    layout: TrainingLayout = TrainingLayout(),
    **options,
) -> FittedForest:
    """Fit bagged regression trees, considering a random third of the features at each node.

    `train` must contain only usable rows, and every tree samples from all of them. Trees are
    scale-invariant, so they are trained on unscaled features. The same rows, seed and `layout`
    produce the same random samples, regardless of storage layout or cluster size.
    `options`, such as `maxBins`, are passed to `RandomForestRegressor` and force the MLlib backend.
    """
    spark = train.sparkSession
    params.check()
    df = train.select(*map(sql_text.name, (*spec.key, *spec.variables)))
    n_rows = df.count()
    n_partitions = layout.partitions(n_rows)
    if not n_partitions:
        raise NoTrainingRows("no usable rows to fit a forest on")

    mllib_params = {
        "featuresCol": RAW_FEATURES,
        "labelCol": LABEL,
        "maxDepth": params.max_depth,
        "minInstancesPerNode": params.min_rows,
        "featureSubsetStrategy": "onethird",
        # Enough memory to build all histograms for a tree level in a single pass.
        "maxMemoryInMB": 1024,
        "cacheNodeIds": params.max_depth > _MAX_SERIALIZED_DEPTH,
        # Lost node IDs are recomputed without a shuffle, so they are rarely worth checkpointing.
        "checkpointInterval": 30,
        **options,
    }
    if n_rows > layout.max_mllib_rows and not options:
        n_features = len(spec.features)
        grower = TreeGrower(
            n_features,
            math.ceil(n_features / 3),
            params.max_depth,
            params.min_rows,
            seed,
        )
        nodes = grow_nodes(df, spec, n_rows, n_partitions, params.num_trees, grower)
        estimator = RandomForestRegressor(
            numTrees=params.num_trees, seed=seed, **mllib_params
        )
        return _BinnedForest(nodes, spec.features, estimator)

    vectors_df = build_assembler(spec.features).transform(df).drop(*spec.features)
    vectors_df = vectors_df.withColumnRenamed(spec.label, LABEL)
    # Sort by features for CPU cache locality: adjacent rows then tend to reach the same nodes.
    # Persist to disk to leave memory for MLlib's binned copies, which are read at every level.
    vectors_df = materialize(
        vectors_df, [RAW_FEATURES], n_partitions, StorageLevel.DISK_ONLY
    )

    def fit_group(tree_offset: int) -> RandomForestRegressionModel:
        n_trees = min(layout.trees_per_fit, params.num_trees - tree_offset)
        # MLlib adds the partition index to the seed, so group seeds must be far apart.
        group_seed = seed + (tree_offset << 32)
        return RandomForestRegressor(
            numTrees=n_trees, seed=group_seed, **mllib_params
        ).fit(vectors_df)

    try:
        vectors_df.count()
        offsets = range(0, params.num_trees, layout.trees_per_fit)
        row_bytes = _estimate_row_bytes(
            len(spec.features), layout.trees_per_fit, mllib_params["cacheNodeIds"]
        )
        n_leaves = layout.trees_per_fit << params.max_depth
        n_threads = _max_concurrent_groups(spark, n_rows * row_bytes, n_leaves)
        groups = map_concurrently(spark, fit_group, offsets, n_threads)
    finally:
        vectors_df.unpersist()
    return _MllibForest(spark, groups, spec.features)


def _estimate_row_bytes(n_features: int, n_trees: int, with_node_ids: bool) -> int:
    """Estimate MLlib's cache per row: bins, sample counts and optionally 3 levels of node IDs."""
    tree_array_bytes = 20 + 4 * n_trees
    return 80 + 4 * n_features + tree_array_bytes * (4 if with_node_ids else 1)


def _max_concurrent_groups(
    spark: SparkSession, cached_bytes: int, n_leaves: int
) -> int:
    """Return how many tree groups fit in memory at once. This does not affect random sampling.

    Each group caches its own copy of the rows, and a spilled copy is reread at every tree level.
    """
    executor_limit = (
        spark.sparkContext.defaultParallelism * _CACHED_BYTES_PER_CORE // cached_bytes
    )
    driver_limit = heap_bytes(spark) // min(
        n_leaves * _HEAP_BYTES_PER_LEAF, _HEAP_BYTES_PER_FIT
    )
    return max(min(executor_limit, driver_limit), 1)


def _merge_forest_models(
    spark: SparkSession, groups: Sequence[RandomForestRegressionModel]
) -> RandomForestRegressionModel:
    """Merge all groups' trees into one model via the JVM, as PySpark has no API for this."""
    if len(groups) == 1:
        return groups[0]
    regression = spark._jvm.org.apache.spark.ml.regression
    first_model = groups[0]._java_obj
    trees = [tree for group in groups for tree in group._java_obj.trees()]
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_trees[:] = trees
    merged_model = regression.RandomForestRegressionModel(
        first_model.uid(), java_trees, first_model.numFeatures()
    )
    param_map = first_model.extractParamMap().put(
        first_model.getParam("numTrees"), len(trees)
    )
    return RandomForestRegressionModel._from_java(merged_model.copy(param_map))


def node_table(
    spark: SparkSession,
    models: Sequence[RandomForestRegressionModel],
    features: Sequence[str],
) -> DataFrame:
    """Convert MLlib forests to one materialized node table. Only saved models expose their nodes."""
    base_path = scratch_path(spark, "trees")
    offsets = accumulate((model.getNumTrees for model in models), initial=0)
    models_by_path = {
        f"{base_path}/trees_before={offset}": model
        for offset, model in zip(offsets, models)
    }
    map_concurrently(
        spark,
        lambda path: models_by_path[path].write().overwrite().save(path),
        models_by_path,
        threads=8,
    )
    mllib_nodes = spark.read.option("basePath", base_path).parquet(
        *(f"{path}/data" for path in models_by_path)
    )
    return from_mllib(
        mllib_nodes.withColumn("treeID", col("trees_before") + col("treeID")), features
    )
