"""Convert between node tables and standard MLlib random forest models.

MLlib can only import trees from a saved model, so exporting saves a placeholder forest with the
right params and then overwrites its `data` directory with the actual nodes.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from tabreg.functions import sql_text
from tabreg.kernels.trees import heap_numbers
from tabreg.operators.features import RAW_FEATURES
from tabreg.operators.forest import NODE_SCHEMA, Forest
from tabreg.runtime import map_concurrently, scratch_path, write_through
from tabreg.sources import files
from tabreg.sources.models import chain_stages, save_model

_NODE_DATA = """named_struct(
    'id', id,
    'prediction', node_value,
    'impurity', impurity,
    'impurityStats',
        array(double(n_rows), n_rows * node_value, n_rows * (impurity + node_value * node_value)),
    'rawCount', n_rows,
    'gain', coalesce(gain, -1D),
    'leftChild', IF(feature IS NULL, -1, 2 * cuts_so_far - 1),
    'rightChild', IF(feature IS NULL, -1, 2 * cuts_so_far),
    'split', named_struct(
        'featureIndex', coalesce(position, -1),
        'leftCategoriesOrThreshold', array_compact(array(threshold)),
        'numCategories', -1
    )
) AS nodeData"""


def to_mllib(
    nodes: DataFrame, features: Sequence[str], settings: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Convert a node table to an MLlib model. All nodes must fit in the driver JVM's memory."""
    spark = nodes.sparkSession
    path = scratch_path(spark, "forest")
    zeros = array_to_vector(array_repeat(lit(0.0), len(features)))
    dummy_df = spark.range(1, numPartitions=1).select(
        zeros.alias(settings.getFeaturesCol()), lit(0.0).alias(settings.getLabelCol())
    )
    placeholder = settings.fit(dummy_df, {settings.bootstrap: False})
    placeholder.copy(
        {placeholder.bootstrap: settings.getBootstrap()}
    ).write().overwrite().save(path)
    write_through(_to_mllib_nodes(nodes, features), f"{path}/data")
    return RandomForestRegressionModel.load(path)


def save_as_mllib(
    preprocessor: Transformer,
    nodes: DataFrame,
    features: Sequence[str],
    settings: RandomForestRegressor,
    path: str,
) -> None:
    """Save the preprocessor and forest as an MLlib pipeline without collecting the node table."""
    # The placeholder predicts NaN, so an interrupted save can't be mistaken for a valid model.
    null_cols = {
        name: when(lit(False), col(name)) for name in ("feature", "threshold", "gain")
    }
    roots = nodes.filter("node_no = 1").withColumns(
        {**null_cols, "node_value": lit(float("nan"))}
    )
    placeholder = to_mllib(roots, features, settings)
    save_model(chain_stages(preprocessor, placeholder), path)
    (stage_path,) = files.glob(
        nodes.sparkSession, f"{path}/stages", f"*_{placeholder.uid}"
    )
    write_through(
        _to_mllib_nodes(nodes, features),
        f"{path}/stages/{stage_path.rpartition('/')[2]}/data",
    )


def _to_mllib_nodes(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build MLlib node rows. IDs are in level order, so split k has children 2k - 1 and 2k."""
    features_sql = ", ".join(map(sql_text.string, features))
    running_window = (
        "OVER (PARTITION BY tree_id ORDER BY node_no ROWS UNBOUNDED PRECEDING)"
    )
    return nodes.selectExpr(
        "*",
        f"int(count(*) {running_window}) - 1 AS id",
        f"int(count(feature) {running_window}) AS cuts_so_far",
        f"int(array_position(array({features_sql}), feature)) - 1 AS position",
    ).selectExpr("int(tree_id) - 1 AS treeID", _NODE_DATA)


def load_forest_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved preprocessor and forest as a pipeline whose last stage is a `Forest`.

    Predictions exactly match those of `load_model`'s pipeline. MLlib, however, collects every node
    as an object and serializes them all on each use, which takes longer than training the trees.
    """
    *preprocessor_paths, forest_path = (
        files.glob(spark, f"{path}/stages", f"*_{uid}")[0]
        for uid in DefaultParamsReader.loadMetadata(path, spark)["paramMap"][
            "stageUids"
        ]
    )
    stages = map_concurrently(
        spark,
        partial(DefaultParamsReader.loadParamsInstance, sc=spark),
        preprocessor_paths,
    )
    assembler_inputs = {
        s.getOutputCol(): s.getInputCols()
        for s in stages
        if isinstance(s, VectorAssembler)
    }
    features = list(map(sql_text.unquoted, assembler_inputs[RAW_FEATURES]))
    nodes = from_mllib(spark.read.parquet(f"{forest_path}/data"), features)
    return chain_stages(*stages, _SavedForest(nodes, features))


class _SavedForest(Forest):
    """A forest that sums predictions in tree order to match MLlib's floating-point rounding."""

    @staticmethod
    def _add_votes(tree_preds: np.ndarray) -> np.ndarray:
        return sum(tree_preds.T)


def from_mllib(mllib_nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert MLlib's saved node rows to a materialized node table."""
    features_sql = ", ".join(map(sql_text.string, features))
    linked_nodes = mllib_nodes.select("treeID", "nodeData.*").selectExpr(
        "bigint(treeID) + 1 AS tree_id",
        f"get(array({features_sql}), split.featureIndex) AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "prediction AS node_value",
        "IF(leftChild < 0, NULL, gain) AS gain",
        "bigint(impurityStats[0]) AS n_rows",
        "id",
        "leftChild",
        "rightChild",
    )
    return write_through(_number_nodes(linked_nodes))


def _number_nodes(nodes: DataFrame) -> DataFrame:
    """Replace MLlib's child pointers with heap-style node numbers, one tree at a time."""

    def number_tree(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        node_no = heap_numbers(
            tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy()
        )
        node_data = tree.drop_columns(["id", "leftChild", "rightChild"])
        return node_data.add_column(1, "node_no", pa.array(node_no))

    return nodes.groupBy("tree_id").applyInArrow(number_tree, NODE_SCHEMA)
