"""Train a forest on a large table whose rows are binned and cached once, at one byte per feature.

Each tree level takes one aggregation: partitions build partial histograms, which are shuffled by
node and merged. Bootstrap samples are regenerated from their seed instead of being stored.

In the lower levels of a deep tree, histograms are larger than the rows they summarize. The rows of
these small nodes are instead shuffled once, by tree and node, and each group is grown as a subtree.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tabreg.functions import sql_text
from tabreg.kernels import binned_rows
from tabreg.kernels.histograms import TreeGrower, bin_edges, child_nodes
from tabreg.operators.sampling import repartition_deterministically
from tabreg.runtime import cached, map_concurrently, local_frame, write_through
from tabreg.spec import TableSpec

MAX_BRANCH_ROWS = 2**17

# Trees up to this depth are grown from histograms alone.
_MAX_HISTOGRAM_DEPTH = 10
# As in MLlib, bin edges are computed from a sample of roughly this many rows.
_BIN_SAMPLE_ROWS = 10_000

_BINNED_NODE_SCHEMA = (
    "tree_id bigint, node_no bigint, position bigint, last_bin bigint, n_rows bigint, "
    "n_left bigint, node_value double, gain double, impurity double"
)
_BLOCK_SCHEMA = "run bigint, bins binary, labels binary"
_PAYLOAD_SCHEMA = "tree_id bigint, node_no bigint, run bigint, arrays array<binary>"


def grow_nodes(
    df: DataFrame,
    spec: TableSpec,
    n_rows: int,
    num_partitions: int,
    num_trees: int,
    growth: TreeGrower,
    max_branch_rows: int = MAX_BRANCH_ROWS,
) -> DataFrame:
    """Grow trees that sample from all `n_rows` rows; return materialized nodes with `impurity`.

    Each subtree group has at most `max_branch_rows` rows. Random sampling is independent of both
    this limit and the number of cores.
    """
    spark = df.sparkSession
    edges = _compute_bin_edges(df, spec, n_rows, growth.seed)
    branch_rows = max_branch_rows if growth.max_depth > _MAX_HISTOGRAM_DEPTH else 0
    # Tree groups share the cached rows and run concurrently to use otherwise idle cores.
    n_groups = min(
        math.ceil(spark.sparkContext.defaultParallelism / num_partitions) + 1, num_trees
    )
    tree_groups = [
        range(offset + 1, num_trees + 1, n_groups) for offset in range(n_groups)
    ]

    values = df.selectExpr(*map(sql_text.as_double, (*spec.features, spec.label)))
    values = values.toDF(*(f"_{index}" for index in range(len(values.columns))))
    binned = values.mapInArrow(
        partial(binned_rows.to_bins, edges), "bins binary, label double"
    )
    repartitioned = repartition_deterministically(binned, ["bins"], num_partitions)
    with_row_ids = repartitioned.withColumn("row", monotonically_increasing_id())
    with cached(with_row_ids.mapInArrow(binned_rows.pack, _BLOCK_SCHEMA)) as blocks:
        blocks.count()
        node_dfs = map_concurrently(
            spark,
            partial(_grow_trees, blocks, growth, branch_rows),
            tree_groups,
            n_groups,
        )
        return write_through(
            _decode_splits(reduce(DataFrame.union, node_dfs), spec.features, edges)
        )


def _decode_splits(
    nodes: DataFrame, features: Sequence[str], edges: list[np.ndarray]
) -> DataFrame:
    """Replace each split's feature index and bin index with its feature name and threshold."""
    splits = [
        (position, last_bin, feature, threshold)
        for position, feature in enumerate(features)
        for last_bin, threshold in enumerate(edges[position].tolist())
    ]
    schema = "position bigint, last_bin bigint, feature string, threshold double"
    gain = when(col("position") >= 0, col("gain")).alias("gain")
    split_lookup = broadcast(local_frame(nodes.sparkSession, splits, schema))
    return nodes.join(split_lookup, ["position", "last_bin"], "left").select(
        "tree_id",
        "node_no",
        "feature",
        "threshold",
        "node_value",
        gain,
        "n_rows",
        "impurity",
    )


def _compute_bin_edges(
    df: DataFrame, spec: TableSpec, n_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges from a hash-based sample.

    Duplicate rows are sampled together, so retry at a higher rate if too few are distinct.
    """
    columns = list(map(sql_text.name, dict.fromkeys(df.columns)))
    row_hash = xxhash64(*columns, lit(seed))
    modulus = max(n_rows // _BIN_SAMPLE_ROWS, 1)
    while True:
        sample_df = (
            df.where(row_hash % modulus == 0)
            .groupBy(*columns)
            .agg(count("*").alias("_n"))
        )
        sample = sample_df.selectExpr(
            "_n", *map(sql_text.as_double, spec.features)
        ).toArrow()
        if modulus == 1 or len(sample) >= _BIN_SAMPLE_ROWS // 2:
            counts, *features = (column.to_numpy() for column in sample.columns)
            return [bin_edges(values, counts) for values in features]
        modulus = max(modulus // 8, 1)


def _grow_trees(
    runs: DataFrame, growth: TreeGrower, branch_rows: int, trees: Sequence[int]
) -> DataFrame:
    """Split large nodes level by level, then grow subtrees from nodes of up to `branch_rows` rows."""
    splits = {tree: np.empty((0, 3), np.int64) for tree in trees}
    large_nodes = {tree: np.array([1]) for tree in trees}
    small_nodes = {tree: np.empty(0, np.int64) for tree in trees}

    def aggregate_by_node(
        mapper: Callable, reducer: Callable, nodes: dict[int, np.ndarray]
    ) -> DataFrame:
        targets = [
            (tree, splits[tree], node_ids)
            for tree, node_ids in nodes.items()
            if node_ids.size
        ]

        def reduce_group(payloads: pa.Table) -> pa.Table:
            return reducer(growth, payloads)

        payload_df = runs.mapInArrow(partial(mapper, growth, targets), _PAYLOAD_SCHEMA)
        return payload_df.groupBy("tree_id", "node_no").applyInArrow(
            reduce_group, _BINNED_NODE_SCHEMA
        )

    levels = []
    while any(node_ids.size for node_ids in large_nodes.values()):
        level = aggregate_by_node(
            binned_rows.send_histograms, binned_rows.choose_cuts, large_nodes
        ).toArrow()
        levels.append(level)
        large_nodes = {}
        level_splits = level.to_pandas().query("position >= 0").sort_values("node_no")
        for tree, group in level_splits.groupby("tree_id"):
            splits[tree] = np.vstack(
                [splits[tree], group[["node_no", "position", "last_bin"]]]
            )
            children = child_nodes(group.node_no.to_numpy())
            is_large = (
                np.column_stack([group.n_left, group.n_rows - group.n_left]).ravel()
                > branch_rows
            )
            large_nodes[tree], small_nodes[tree] = children[is_large], np.append(
                small_nodes[tree], children[~is_large]
            )

    nodes = runs.sparkSession.createDataFrame(
        pa.concat_tables(levels), _BINNED_NODE_SCHEMA
    )
    if any(node_ids.size for node_ids in small_nodes.values()):
        nodes = nodes.union(
            aggregate_by_node(
                binned_rows.send_rows, binned_rows.grow_branch, small_nodes
            )
        )
    return nodes
