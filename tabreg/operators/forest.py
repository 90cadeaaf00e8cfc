"""A random forest stored as a node table, with scoring, explanation, pruning and persistence."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
    zip_with,
)

from tabreg.functions import sql_text
from tabreg.functions.numeric import all_finite, round_for_comparison
from tabreg.kernels.trees import (
    PackedTrees,
    pack_trees,
    compute_path_contributions,
    predict_per_tree,
)
from tabreg.operators.features import require_columns, require_absent_columns
from tabreg.operators.reshape import fill_missing_column_rows, rank_columns
from tabreg.runtime import write_through

NODE_SCHEMA = (
    "tree_id bigint, node_no bigint, feature string, threshold double, node_value double, "
    "gain double, n_rows bigint"
)

# Enough for 100 full trees of depth 15. A packed node takes 16 bytes.
MAX_BROADCAST_NODES = 7_000_000

# A tree group's per-row partial sums, yielded one batch of rows at a time.
_SumBatches = Iterator[np.ndarray]


class Forest(Transformer, HasInputCols, MLReadable, MLWritable):
    """A pipeline stage that appends `prediction`, the mean prediction of the trees in `nodes`.

    A tree's root is node 1. From node n a row moves to 2n if its value for the node's feature is
    at most the threshold, otherwise to 2n + 1. Traversal stops when the feature is unknown, the
    threshold is non-finite or the child is missing, and the tree predicts that node's `node_value`.
    Trees without a root are ignored. The prediction is null if any feature is non-finite or no
    tree has a root.

    Scoring requires no shuffle. The trees are broadcast in groups of at most `max_broadcast_nodes`
    nodes (a larger tree forms its own group), and each group is scored in a separate pass.
    """

    def __init__(
        self,
        nodes: DataFrame | Callable[[], DataFrame],
        features: Sequence[str],
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ) -> None:
        super().__init__()
        self._set(inputCols=list(features))
        self.max_broadcast_nodes = max_broadcast_nodes
        self._trees = _LazyTrees(nodes, list(features), max_broadcast_nodes)

    @property
    def nodes(self) -> DataFrame:
        """The node table. If a callable was provided, it is evaluated on first access."""
        return self._trees.nodes

    @property
    def features(self) -> list[str]:
        """The unscaled feature columns that the trees may split on."""
        return self.getInputCols()

    @staticmethod
    def _add_votes(tree_preds: np.ndarray) -> np.ndarray:
        """Sum the tree predictions for each row, with rounding independent of the batch size."""
        return np.ascontiguousarray(tree_preds).sum(axis=1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sum_predictions = self._add_votes

        def score_group(
            trees: PackedTrees, columns: Sequence[pa.Array], _: int
        ) -> _SumBatches:
            return (
                sum_predictions(preds)[:, None]
                for preds in predict_per_tree(trees, columns)
            )

        sums_df = self._trees.add_up(dataset, "prediction", score_group)
        return sums_df.withColumn("prediction", self._mean(col("prediction")[0]))

    def with_staged_predictions(
        self,
        df: DataFrame,
        tree_counts: Sequence[int] | None = None,
        output_col: str = "predictions",
    ) -> DataFrame:
        """Append an array of the first k trees' mean prediction, for each given k (default: all)."""
        counts = np.array(tree_counts or range(1, self._trees.count + 1), int)
        counts = counts.clip(max=self._trees.count)

        def score_stages(
            trees: PackedTrees, columns: Sequence[pa.Array], tree_offset: int
        ) -> _SumBatches:
            for preds in predict_per_tree(trees, columns):
                prefix_sums = np.pad(preds, ((0, 0), (1, 0))).cumsum(axis=1)
                yield prefix_sums[
                    :, (counts - tree_offset).clip(0, preds.shape[1])
                ] / counts

        return self._trees.add_up(df, output_col, score_stages)

    def explain(self, df: DataFrame) -> DataFrame:
        """Append `prediction` and its additive components: `base_value` and each `<feature>_effect`.

        The base value is the mean root value. Each change in node value along a decision path is
        attributed to the split feature, and an effect is a feature's mean contribution per tree.
        """
        component_cols = [
            "base_value",
            *(f"{feature}_effect" for feature in self.features),
        ]
        require_absent_columns(df, "prediction", *component_cols)
        sums_df = self._trees.add_up(
            df,
            "_parts",
            lambda trees, columns, _: compute_path_contributions(trees, columns),
        )
        components = [f"_parts[{index}]" for index in range(len(component_cols))]
        sums = {
            "prediction": sql_text.total(components),
            **dict(zip(component_cols, components)),
        }
        means = {name: self._mean(expr(total)) for name, total in sums.items()}
        return sums_df.withColumns(means).drop("_parts")

    def _mean(self, total: Column) -> Column:
        return try_divide(total, lit(self._trees.count))

    def within_reach(self, scorable_df: DataFrame) -> DataFrame:
        """Return the scorable rows that get a prediction: all of them, unless no tree has a root.

        Filtering on the prediction itself would make Spark compute it twice.
        """
        return scorable_df if self._trees.count else scorable_df.filter(lit(False))

    def cut(self, num_trees: int, max_depth: int) -> "Forest":
        """Return a forest of the trees with IDs up to `num_trees`, pruned to `max_depth`."""
        if num_trees < 1 or max_depth < 0:
            raise ValueError(f"no forest has {num_trees} trees of depth {max_depth}")
        within_limits = (col("tree_id") <= num_trees) & (
            col("node_no") < 2 ** (max_depth + 1)
        )
        return Forest(
            self.nodes.filter(within_limits), self.features, self.max_broadcast_nodes
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the nodes as Parquet alongside the stage's metadata."""
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for forests saved with `write`."""
        return _ForestReader(cls)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.nodes.write.parquet(f"{path}/nodes")
        super().saveImpl(path)


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> Forest:
        metadata = self.loadMetadata(path, self.sparkSession)
        nodes = self.sparkSession.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        # Copy the nodes so the loaded model still works if its directory is overwritten.
        return Forest(write_through(nodes), metadata["paramMap"]["inputCols"])


class _LazyTrees:
    """Lazily loads, packs and broadcasts a forest's rooted trees, caching each step."""

    def __init__(
        self,
        nodes: DataFrame | Callable[[], DataFrame],
        features: list[str],
        max_group_nodes: int,
    ) -> None:
        self._source = nodes
        self._features = features
        self._group_nodes = max_group_nodes

    @cached_property
    def nodes(self) -> DataFrame:
        return self._source() if callable(self._source) else self._source

    @cached_property
    def _sizes(self) -> dict[int, int]:
        """The node count of each tree that has a root, ordered by tree ID."""
        trees = self.nodes.filter("node_no >= 1").groupBy("tree_id")
        tree_stats = sorted(trees.agg(F.count("*"), F.min("node_no")).collect())
        return {
            tree_id: size
            for tree_id, size, min_node_no in tree_stats
            if min_node_no == 1
        }

    @property
    def count(self) -> int:
        return len(self._sizes)

    @cached_property
    def _groups(self) -> dict[int, Broadcast]:
        """The broadcast tree groups, keyed by offset (the number of preceding trees)."""
        groups, capacity = {}, 0
        for index, (tree_id, size) in enumerate(self._sizes.items()):
            if size > capacity:
                tree_ids, capacity = groups.setdefault(index, []), self._group_nodes
            tree_ids.append(tree_id)
            capacity -= size
        return {
            offset: self._broadcast(tree_ids) for offset, tree_ids in groups.items()
        }

    def _broadcast(self, tree_ids: list[int]) -> Broadcast:
        features_sql = ", ".join(map(sql_text.string, self._features))
        feature_index = expr(f"int(array_position(array({features_sql}), feature)) - 1")
        position = coalesce(
            when(all_finite("threshold"), feature_index), lit(-1)
        ).alias("position")
        group_df = self.nodes.filter(
            f"node_no >= 1 AND tree_id IN ({', '.join(map(str, tree_ids))})"
        )
        indexed_df = group_df.select(
            "tree_id", "node_no", position, "threshold", "node_value"
        )
        return group_df.sparkSession.sparkContext.broadcast(
            pack_trees(indexed_df.toArrow())
        )

    def add_up(
        self, df: DataFrame, output_col: str, kernel: Callable[..., _SumBatches]
    ) -> DataFrame:
        """Append the kernel's output arrays summed over all groups, or null for unscorable rows.

        Batch results are materialized between groups so a worker holds only one group at a time.
        """
        require_columns(df, self._features)
        require_absent_columns(df, output_col)
        feature_cols = [expr(sql_text.as_double(name)) for name in self._features]
        total = lit(None).cast("array<double>")
        for tree_offset, broadcast_trees in self._groups.items():
            partial_sum = _make_tree_group_udf(kernel, broadcast_trees, tree_offset)(
                *feature_cols
            )
            if tree_offset:
                df = df.withColumn(output_col, total)
                df = df if df.isStreaming else write_through(df)
                partial_sum = zip_with(output_col, partial_sum, lambda acc, x: acc + x)
            total = partial_sum
        return df.withColumn(output_col, when(all_finite(*self._features), total))


def _make_tree_group_udf(
    kernel: Callable[..., _SumBatches], broadcast_trees: Broadcast, tree_offset: int
) -> Callable:
    @arrow_udf("array<double>")
    def tree_sums(*columns: pa.Array) -> pa.Array:
        sums = np.vstack(list(kernel(broadcast_trees.value, columns, tree_offset)))
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
        )

    return tree_sums


def feature_importances(forest: Forest) -> DataFrame:
    """Return each feature's mean share of per-tree variance reduction, its node count and rank.

    The importances sum to 1, unless no tree has a split.
    """
    split_nodes = forest.nodes.filter(
        col("feature").isin(forest.features)
        & all_finite("gain")
        & expr("gain > 0 AND n_rows > 0")
    )
    per_feature = (
        split_nodes.groupBy("tree_id", "feature")
        .agg(expr("sum(gain * n_rows) AS weight"), F.count("*").alias("n_nodes"))
        .withColumn("share", expr("weight / sum(weight) OVER (PARTITION BY tree_id)"))
        .groupBy("feature")
        .agg(F.sum("share").alias("shares"), F.sum("n_nodes").alias("n_nodes"))
    )
    importances = fill_missing_column_rows(
        per_feature, forest.features, ["n_nodes"], "feature"
    ).selectExpr(
        "feature", "coalesce(shares / sum(shares) OVER (), 0D) AS importance", "n_nodes"
    )
    return rank_columns(importances, round_for_comparison("importance"), "feature")


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """The `k` best-ranked rows of `feature_importances`, in order and not rescaled."""
    return (
        importances.select("rank_no", "feature", "importance")
        .orderBy("rank_no")
        .limit(k)
    )
