"""Distributed ordered scans: running sums and forward fill.

A window sorts each group in one task, which fails for a group with a third of a large table.
These operators range-partition the rows evenly, regardless of group size. Each partition is
scanned independently, then adjusted using a small summary of the preceding partitions.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
)

from tabreg.operators.reshape import join_groups
from tabreg.runtime import broadcast_if_small, write_through

Batches = Iterator[pa.RecordBatch]


def _scan_range_partitions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    scan_fn: Callable[[Batches], Batches],
) -> DataFrame:
    """Add the partition ID as `_slice` and apply `scan_fn` to each sorted range partition.

    Range boundaries are sampled, so the result must be materialized if it is read twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = sorted_df.withColumn("_slice", spark_partition_id())
    return partitioned_df.mapInArrow(scan_fn, partitioned_df.schema)


def _running_sums_within_partitions(
    df: DataFrame, order_by: Sequence[str | Column], sum_exprs: dict[str, Column]
) -> DataFrame:
    """Add `_slice` and a partition-local running sum for each named expression in `sum_exprs`."""
    names = list(sum_exprs)

    def accumulate_batches(batches: Batches) -> Batches:
        totals = dict.fromkeys(names, 0)
        for batch in filter(len, batches):
            for name in names:
                running_sum = pc.cumulative_sum(batch[name], start=totals[name])
                totals[name] = running_sum[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, running_sum
                )
            yield batch

    return _scan_range_partitions(
        df.withColumns(sum_exprs), order_by, accumulate_batches
    )


def summarize_running_sum(
    df: DataFrame, by: Sequence[str], order_by: str, value_col: str, **aggregates: str
) -> DataFrame:
    """Aggregate a running sum without materializing it, returning one row per group and partition.

    The SQL `aggregates` can reference the column `running`. Adding the partition's `offset` to it
    gives the group's running sum of `value_col`, including the current row. `total` is the sum
    over the whole group. Values of `order_by` must be unique within each group.
    """
    group_window = Window.partitionBy(*by)
    partition_stats = (
        _running_sums_within_partitions(
            df, [*by, order_by], {"running": col(value_col)}
        )
        .groupBy(*by, "_slice")
        .agg(
            F.sum(value_col).alias("_own"),
            max_by("running", order_by).alias("_last"),
            *(expr(sql).alias(name) for name, sql in aggregates.items()),
        )
    )
    offset = F.sum("_own").over(group_window.orderBy("_slice")) - col("_last")
    total = F.sum("_own").over(group_window)
    return partition_stats.select(
        *by, offset.alias("offset"), total.alias("total"), *aggregates
    )


def running_counts(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add the per-group running sum and total of each count column.

    The new columns are `running_*`, which includes the current row, and `total_*`.
    """
    sum_exprs = {f"running_{name}": col(name).cast("bigint") for name in count_cols}
    partitioned_df = write_through(
        _running_sums_within_partitions(df, [*by, *order_by], sum_exprs)
    )

    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in count_cols),
            *(expr(f"max({name}) AS {name}") for name in sum_exprs),
        )
        .selectExpr(
            *by,
            "_slice",
            *(
                f"sum({n}) OVER ({partition_clause} ORDER BY _slice) - running_{n} AS _to_{n}"
                for n in count_cols
            ),
            *(
                f"sum({name}) OVER ({partition_clause}) AS total_{name}"
                for name in count_cols
            ),
        )
    )
    # Without grouping keys there is one offset per shuffle partition, so skip the size check.
    offsets = broadcast_if_small(offsets) if by else broadcast(offsets)
    return (
        join_groups(partitioned_df, offsets, [*by, "_slice"])
        .withColumns(
            {
                f"running_{name}": expr(f"running_{name} + _to_{name}")
                for name in count_cols
            }
        )
        .drop("_slice", *(f"_to_{name}" for name in count_cols))
    )


def fill_forward(
    df: DataFrame, order_by: Sequence[str | Column], column: str
) -> DataFrame:
    """Replace nulls in `column` with the last preceding non-null value in global sort order."""

    def fill_batches(batches: Batches) -> Batches:
        last_value = None
        for batch_no, batch in enumerate(filter(len, batches), start=1):
            batch_values = batch[column]
            values = pa.concat_arrays(
                [
                    (
                        pa.nulls(1, batch_values.type)
                        if last_value is None
                        else last_value
                    ),
                    batch_values,
                ]
            )
            indices = np.arange(len(values))
            is_valid = values.is_valid().to_numpy(zero_copy_only=False)
            filled = values.take(np.maximum.accumulate(indices * is_valid)[1:])
            last_value = filled[-1:]
            end_markers = pa.array(
                np.full(len(batch_values), batch_no),
                mask=indices[1:] < len(batch_values),
            )
            for name, array in ((column, filled), ("_ends_batch", end_markers)):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, array
                )
            yield batch

    unmarked_df = df.withColumn("_ends_batch", lit(None).cast("bigint"))
    partitioned_df = write_through(
        _scan_range_partitions(unmarked_df, order_by, fill_batches)
    )
    last_values = (
        partitioned_df.filter(isnotnull("_ends_batch"))
        .groupBy("_slice")
        .agg(max_by(column, "_ends_batch").alias(column))
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fill_values = last_values.select(
        "_slice", last(column, True).over(preceding_window).alias("_inherited")
    )
    return (
        partitioned_df.join(broadcast_if_small(fill_values), "_slice")
        .withColumn(column, coalesce(column, "_inherited"))
        .select(*df.columns)
    )
