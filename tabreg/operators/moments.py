"""Pairwise means, sums of squares and co-moments for correlations and linear regression.

SQL aggregates would need quadratic work per row. Instead, each task uses matrix products to
pre-aggregate its rows into one set of moments per group. Only these partial aggregates are
shuffled, keyed by variable pair, so a large group costs no more to shuffle than a small one.
All sums are centered to avoid precision loss when values have a large offset.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabreg.functions import sql_text
from tabreg.kernels import batches, pair_moments

MOMENTS_SCHEMA = ", ".join(
    ["index_a int, index_b int, n bigint, products double"]
    + [f"{field}_{side} double" for field in pair_moments.SIDE_FIELDS for side in "ab"]
)

# A task flushes its buffer once it holds more than this many groups.
_MAX_BUFFERED_GROUPS = 2000


def as_vector(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return expr(f"array({', '.join(map(sql_text.as_double, columns))})")


def vector_moments(
    df: DataFrame, vector: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute an array column's moments, with one row per group and pair `index_a` <= `index_b`.

    Each pair covers the `n` rows in which both elements are finite.
    """
    vectors_df = df.select(*group_cols, vector.cast("array<double>").alias("_vector"))
    schema = StructType(
        [*vectors_df.schema.fields[:-1], *StructType.fromDDL(MOMENTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    key_cols = list(group_cols)

    def flush(buffer: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for _, same_shape_items in groupby(
            buffer.items(), key=lambda item: item[1].shape
        ):
            groups, moments = zip(*same_shape_items)
            columns = pair_moments.to_pairs(np.stack(moments))
            group_indices = np.arange(len(groups)).repeat(
                len(columns["n"]) // len(groups)
            )
            for field, values in zip(arrow_schema, zip(*groups)):
                columns[field.name] = pa.array(values, field.type).take(group_indices)
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        buffer.clear()

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for group, vectors in batches.iter_group_values(
            record_batches, key_cols, "_vector"
        ):
            acc = buffer.get(group, pair_moments.empty_moments())
            buffer[group] = pair_moments.merge(acc, pair_moments.of_vectors(vectors))
            if len(buffer) > _MAX_BUFFERED_GROUPS:
                yield from flush(buffer)
        yield from flush(buffer)

    return merge_moments(vectors_df.mapInArrow(aggregate_partition, schema), group_cols)


def merge_moments(partials_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge the moments of disjoint row sets by adding within-set and between-set variation."""
    key_cols = [*group_cols, "index_a", "index_b"]
    window = f"OVER (PARTITION BY {', '.join(map(sql_text.name, key_cols))})"
    shift_exprs = [
        f"mean_{s} - sum(n * mean_{s}) {window} / greatest(sum(n) {window}, 1) AS shift_{s}"
        for s in "ab"
    ]
    agg_exprs = [
        "sum(n) AS n",
        "sum(products + n * shift_a * shift_b) AS products",
        *(f"sum(n * mean_{s}) / greatest(sum(n), 1) AS mean_{s}" for s in "ab"),
        *(f"sum(squares_{s} + n * shift_{s} * shift_{s}) AS squares_{s}" for s in "ab"),
        *(f"min(low_{s}) AS low_{s}" for s in "ab"),
        *(f"max(high_{s}) AS high_{s}" for s in "ab"),
    ]
    return (
        partials_df.selectExpr("*", *shift_exprs)
        .groupBy(*key_cols)
        .agg(*map(expr, agg_exprs))
    )
