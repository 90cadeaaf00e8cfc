"""Split conformal prediction intervals with a given coverage probability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tabreg.functions import sql_text
from tabreg.functions.numeric import all_finite
from tabreg.operators.features import require_absent_columns
from tabreg.operators.ordering import running_counts
from tabreg.operators.skew import join_lookup


def with_margins(
    scored_df: DataFrame,
    label: str,
    is_calibration: Column,
    by: Sequence[str],
    coverage_pct: int = 90,
) -> DataFrame:
    """Add each group's `n_calibration` and `margin`. Null keys form their own group.

    Given a group's n labelled rows matching `is_calibration`, the margin is exactly the
    ceil((n + 1) * coverage_pct / 100)-th smallest absolute error, or null if that rank exceeds n.
    Sorting is distributed across tasks. `scored_df` is read twice, so consider materializing it.
    """
    if not 0 < coverage_pct < 100:
        raise ValueError(
            f"the coverage must lie between 0 and 100 percent, not {coverage_pct}"
        )
    require_absent_columns(scored_df, "n_calibration", "margin")
    keyed_df = scored_df.withColumn("_group", struct(*map(sql_text.name, by)))
    abs_error = F.abs(col(sql_text.name(label)) - col("prediction")).alias("error")
    calibration_df = keyed_df.filter(is_calibration & all_finite(label, "prediction"))
    error_counts = calibration_df.groupBy("_group", abs_error).count()
    meets_coverage = (
        col("running_count") * 100 >= (col("total_count") + 1) * coverage_pct
    )
    margins = (
        running_counts(error_counts, ["_group"], ["error"], ["count"])
        .groupBy("_group")
        .agg(
            F.max("total_count").alias("n_calibration"),
            F.min(when(meets_coverage, col("error"))).alias("margin"),
        )
    )
    row_struct = struct(*map(sql_text.name, scored_df.columns))
    joined_df = join_lookup(keyed_df, margins, ["_group"], row_struct, "left")
    return joined_df.fillna(0, ["n_calibration"]).drop("_group")
