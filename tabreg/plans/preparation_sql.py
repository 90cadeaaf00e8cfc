"""DuckDB reference queries for the jobs in `preparation`."""

from tabreg.plans.shared_sql import (
    BLOCKS,
    DERIVED,
    FEATURES,
    INPUTS,
    READINGS,
    VARIABLES,
    draw,
    for_each_column,
    melted,
    names,
)

_Z_SCORES = for_each_column(
    """IF((SELECT min($) < max($) FROM fitted_on),
          ($ - (SELECT avg($) FROM fitted_on)) / (SELECT stddev_samp($) FROM fitted_on), 0) AS $""",
    FEATURES,
)

_VALUE_COUNTS = """
    SELECT '$' AS column_name, count(*) - count($) AS n_null,
           count(*) FILTER (isnan($)) AS n_nan, count(*) FILTER (isinf($)) AS n_infinite,
           count(*) FILTER (isfinite($)) AS n_finite, count(*) FILTER ($ = 0) AS n_zero
    FROM blocks"""

STAGE_AND_LOAD_CSV_SQL = "SELECT * FROM block_groups"

DERIVE_FEATURES_SQL = f"WITH {BLOCKS} SELECT block_id, {DERIVED} FROM blocks"

ASSEMBLE_FEATURE_VECTORS_SQL = f"""
    SELECT block_id, [{INPUTS}] AS features, med_house_val AS label
    FROM block_groups WHERE {for_each_column("NOT isnan($)", INPUTS, " AND ")}"""

INVALID_VALUE_REPORT_SQL = (
    f"WITH {BLOCKS} {for_each_column(_VALUE_COUNTS, VARIABLES, ' UNION ALL ')}"
)

SPLIT_AND_FOLD_ROWS_SQL = f"""
    WITH {BLOCKS}
    SELECT block_id, split, IF(split = 'train', ({draw("fold")} >= 0.5)::INTEGER, NULL) AS fold
    FROM blocks"""

SHAPE_AND_SPLIT_SIZES_SQL = f"""
    WITH {BLOCKS}
    SELECT count(*) AS n_rows,
           (SELECT count(*)::INTEGER FROM (DESCRIBE block_groups)) AS n_columns,
           13 AS n_features,
           count(*) FILTER (NOT usable) AS n_dropped,
           count(*) FILTER (usable AND split = 'train') AS n_train,
           count(*) FILTER (usable AND split = 'test') AS n_test
    FROM blocks"""

SAMPLE_BLOCKS_SQL = f"SELECT * FROM block_groups WHERE {draw('sample')} < 0.05"

SCALER_STATISTICS_SQL = f"""
    WITH {BLOCKS},
    wanted AS (SELECT column_name, unnest(['all', 'train']) AS fitted_on FROM {names(FEATURES)})
    SELECT fitted_on, w.column_name AS feature, count(value) AS n, avg(value) AS mean,
           IF(min(value) = max(value), 0, stddev_samp(value)) AS stddev
    FROM wanted w LEFT JOIN {melted("blocks", FEATURES)} m
        ON m.column_name = w.column_name AND usable AND fitted_on IN ('all', split)
    GROUP BY ALL"""

PREPARE_TRAIN_TEST_SQL = f"""
    WITH {BLOCKS}, fitted_on AS (SELECT * FROM blocks WHERE usable)
    SELECT block_id, split, {_Z_SCORES}, med_house_val AS label FROM blocks WHERE usable"""

APPLY_SAVED_PREPROCESSOR_SQL = f"""
    WITH {BLOCKS}, {READINGS}, fitted_on AS (SELECT * FROM blocks WHERE usable AND split = 'train')
    SELECT record_id, {_Z_SCORES} FROM readings WHERE scorable AND EXISTS (FROM fitted_on)"""
