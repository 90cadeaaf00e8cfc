"""Exact quantiles for groups of any size, using histogram refinement instead of a full sort.

`percentile` holds a whole group in one buffer. This module counts values in narrow buckets
(cells) and refines only the cells that contain a quantile cut point. Only counts are shuffled.
This takes two passes. While a cell is still too large to sort in one task, an additional pass
splits it into a few thousand subcells.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    log,
    sequence,
    when,
)

from tabreg.operators.reshape import finite_values, join_groups
from tabreg.runtime import broadcast_if_small

MAX_SORTED_VALUES = 1_000_000
_SUBCELLS = 4096


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    parts: int,
    by: Sequence[str] = (),
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute the quantiles that split each column's finite values into `parts` equal parts.

    Returns one row per group, `column_name` and 1-based `cut_no` k. Of the `n` values, `lower` is
    the ceil(k n / parts)-th smallest and `upper` the (floor(k n / parts) + 1)-th; they differ only
    when the cut point falls between two values. `n_up_to` counts the values at or below `lower`.
    """
    if parts < 2:
        raise ValueError(f"a cut needs at least two parts, not {parts}")
    keys = [*by, "column_name"]
    values_df = finite_values(df, columns, by).withColumn(
        "band", _value_band(col("value"), parts)
    )
    band_counts = _count_cells(values_df, keys, col("band"))
    rank_exprs = {
        "n": F.sum("size").over(Window.partitionBy(*keys)),
        "below": col("before"),
    }
    cells = _filter_cells_with_cuts(band_counts.withColumns(rank_exprs), keys, parts)

    is_oversized = expr(f"size > {max_sorted_values} AND low < high")
    subcell_index = floor(expr("try_divide(value - low, high - low)") * _SUBCELLS)
    is_final_pass = False
    while not is_final_pass:
        cells = broadcast_if_small(cells)
        is_final_pass = cells.filter(is_oversized).isEmpty()
        candidates = join_groups(values_df, cells, [*keys, "band"]).filter(
            "value BETWEEN low AND high"
        )
        cell_key = when(is_oversized, subcell_index).otherwise(col("value"))
        refined_cells = _count_cells(candidates, [*keys, "n", "below"], cell_key)
        cells = _filter_cells_with_cuts(
            refined_cells.withColumn("below", expr("below + before")), keys, parts
        )

    return (
        cells.withColumn("cut_no", explode(sequence(*_cut_range(parts))))
        .groupBy(*keys, "cut_no", "n")
        .agg(
            expr("min(below + size) AS n_up_to"),
            F.min("low").alias("lower"),
            F.max("low").alias("upper"),
        )
    )


def _value_band(value: Column, parts: int) -> Column:
    """Map a value to a signed log-scale band, without requiring statistics on the data.

    Bands narrow as `parts` increases, and are about 3% wide for a median.
    """
    # The logarithm of a positive double is above -745.
    magnitude = ceil((log(F.abs(value)) + 745) * (16 * parts))
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _count_cells(
    values_df: DataFrame, keys: Sequence[str], cell_key: Column
) -> DataFrame:
    """Compute each cell's `size`, bounds (`low`, `high`) and preceding value count (`before`)."""
    cells = values_df.groupBy(*keys, "band", cell_key.alias("cell")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return cells.withColumn("before", F.sum("size").over(running_window) - col("size"))


def _cut_range(parts: int) -> tuple[Column, Column]:
    """Return the indices of the first and last cut points in a cell, including its boundaries."""
    first_cut = expr(f"int(greatest((below * {parts} + n - 1) DIV n, 1))")
    last_cut = expr(f"int(least((below + size) * {parts} DIV n, {parts - 1}))")
    return first_cut, last_cut


def _filter_cells_with_cuts(
    cells: DataFrame, keys: Sequence[str], parts: int
) -> DataFrame:
    first_cut, last_cut = _cut_range(parts)
    return cells.filter(first_cut <= last_cut).select(
        *keys, "band", "n", "below", "size", "low", "high"
    )
