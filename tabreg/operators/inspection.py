"""Inspect a fitted model by scoring perturbed rows. Each method scores all variants in one pass."""

import math
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    xxhash64,
)

from tabreg.functions import sql_text
from tabreg.functions.draws import SEED
from tabreg.functions.metrics import mae, mse, rmse
from tabreg.operators.forest import Forest
from tabreg.runtime import local_frame
from tabreg.spec import TableSpec

_ROWS_PER_RING = 1000


def partial_dependence(
    model: Transformer, df: DataFrame, feature: str, values: Sequence[float]
) -> DataFrame:
    """Summarize the predictions when every row's `feature` is set to each value in turn."""
    grid_values = [float(value) for value in dict.fromkeys(values)]
    column = sql_text.name(feature)
    variants_df = df.drop(feature).withColumn(feature, explode(lit(grid_values)))
    summary_df = (
        model.transform(variants_df)
        .groupBy(column)
        .agg(
            count("prediction").alias("n"),
            avg("prediction").alias("mean_prediction"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
        )
    )
    grid_df = local_frame(df.sparkSession, zip(grid_values), f"{column} double")
    return grid_df.join(broadcast(summary_df), feature, "left").fillna(0, ["n"])


def error_by_tree_count(forest: Forest, df: DataFrame, label_col: str) -> DataFrame:
    """Compute the RMSE and MAE of the first `n_trees` trees, for every tree count."""
    # posexplode_outer stops the optimizer from scoring a second time to filter out empty arrays.
    return (
        forest.with_staged_predictions(df)
        .withColumnRenamed(label_col, "_label")
        .select("_label", posexplode_outer("predictions").alias("place", "prediction"))
        .filter(isnotnull("place"))
        .groupBy((col("place") + 1).alias("n_trees"))
        .agg(
            count("*").alias("n"),
            rmse("_label").alias("rmse"),
            mae("_label").alias("mae"),
        )
    )


def with_donor_features(df: DataFrame, spec: TableSpec, seed: int = SEED) -> DataFrame:
    """Append `donor`, the features of another random row. Every row is a donor exactly once.

    Rows are hashed into small buckets and cyclically shifted by one within each. Bucket assignment
    and order are random, so any row is equally likely to be the donor; no global sort is needed.
    """
    n_buckets = max(math.ceil(df.count() / _ROWS_PER_RING), 1)
    row_hash = xxhash64(lit(seed), *map(sql_text.name, (*spec.key, *spec.variables)))
    window = Window.partitionBy("_ring").orderBy("_position")
    features = struct(*map(sql_text.name, spec.features))
    return (
        df.withColumn("_position", row_hash)
        .withColumn("_ring", pmod("_position", lit(n_buckets)))
        .withColumn(
            "donor", coalesce(lead(features).over(window), first(features).over(window))
        )
        .drop("_position", "_ring")
    )


def permutation_importance(
    model: Transformer, df: DataFrame, spec: TableSpec, seed: int = SEED
) -> DataFrame:
    """Compute the increase in MSE when each feature is permuted across the usable rows."""
    permuted_cols = {
        feature: expr(f"IF(_variant = {variant}, donor.{column}, {column})")
        for variant, feature in enumerate(spec.features, start=1)
        for column in [sql_text.name(feature)]
    }
    # Variant 0 is the unmodified baseline row.
    variants_df = (
        with_donor_features(df, spec, seed)
        .withColumn("_variant", explode(sequence(lit(0), lit(len(permuted_cols)))))
        .withColumns(permuted_cols)
    )
    return (
        model.transform(variants_df)
        .groupBy("_variant")
        .agg(count("prediction").alias("n"), mse(spec.label).alias("shuffled_mse"))
        .withColumn("base_mse", first("shuffled_mse").over(Window.orderBy("_variant")))
        .filter("_variant > 0 AND n > 0")
        .select(
            element_at(lit(list(spec.features)), col("_variant")).alias("feature"),
            "n",
            "base_mse",
            "shuffled_mse",
            expr("shuffled_mse - base_mse AS importance"),
        )
    )
