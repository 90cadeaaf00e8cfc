"""Reduce a feed of revisions to the current state of each key.

The latest records are selected by aggregation rather than a window, so each task shuffles one
row per key and keys with many revisions do not cause skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, max_by, struct, when

from tabreg.functions.numeric import all_finite


def drop_nearby_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate within each Arrow batch, without a shuffle. `id_col` must be non-null.

    Spark does map-side deduplication for batch queries but not for streams, where a frequently
    resent row would overload one task. This costs a pass through a Python UDF.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), dtype=bool)
        is_first[
            np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return df.filter(is_first_in_batch.asNondeterministic()(id_col))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order_by`, with nulls sorted first."""
    value_struct = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(value_struct, struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*df.columns)


def upsert_revisions(
    target_df: DataFrame,
    feed_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    label: str,
    revision_id_col: str,
) -> DataFrame:
    """Upsert each key's latest revision into the target, including its null values.

    Labels arrive late, so each key uses its latest finite label, falling back to the target's.
    Adds the revision ID and an `outcome` column: 'inserted', 'updated' or 'kept'.
    """
    target_df = target_df.drop(revision_id_col, "outcome")
    value_cols = [name for name in target_df.columns if name not in key]
    sort_key = struct(*order_by)
    latest_revisions = feed_df.groupBy(*key).agg(
        max_by(struct(*value_cols, revision_id_col), sort_key).alias("new"),
        max_by(label, when(all_finite(label), sort_key)).alias("new_label"),
    )
    old, new = col("old"), col("new")
    merge_exprs = {
        name: when(new.isNull(), old[name]).otherwise(new[name]) for name in value_cols
    }
    merge_exprs[label] = coalesce("new_label", old[label])
    outcome = (
        when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    return (
        target_df.select(*key, struct(*value_cols).alias("old"))
        .join(latest_revisions, list(key), "full")
        .withColumns(
            {**merge_exprs, revision_id_col: new[revision_id_col], "outcome": outcome}
        )
        .select(*target_df.columns, revision_id_col, "outcome")
    )
