"""DuckDB reference queries for the exact jobs in `valuation`."""

from tabreg.plans.shared_sql import (
    BLOCKS,
    FEATURES,
    SCORED_BLOCKS,
    for_each_column,
    error_metrics,
    forest_scoring_ctes,
    names,
)

SCORE_SAVED_FOREST_SQL = (
    f"WITH RECURSIVE {SCORED_BLOCKS} SELECT block_id, prediction FROM scored"
)

_EFFECT = "coalesce(sum(credit) FILTER (cut_on = '$'), 0) / nullif(count(root), 0) AS $_effect"

EXPLAIN_VALUATIONS_SQL = f"""
    WITH RECURSIVE {SCORED_BLOCKS},
    steps AS (
        SELECT row_key, IF(node_no = 1, node_value, NULL) AS root, lag(feature) OVER way AS cut_on,
               node_value - lag(node_value) OVER way AS credit
        FROM walk WINDOW way AS (PARTITION BY row_key, tree_id ORDER BY node_no))
    SELECT block_id, prediction, avg(root) AS base_value, {for_each_column(_EFFECT, FEATURES)}
    FROM scored LEFT JOIN steps ON row_key = block_id WHERE scorable
    GROUP BY block_id, prediction"""

VALUATION_RANGES_SQL = f"""
    WITH RECURSIVE {SCORED_BLOCKS},
    valued AS (
        SELECT *, IF(usable, abs(med_house_val - prediction), NULL) AS error
        FROM scored WHERE isfinite(prediction)),
    margins AS (
        SELECT county_id AS county, count(*) AS n,
               list(error ORDER BY error)[(9 * (count(*) + 1) + 9) // 10] AS margin
        FROM valued WHERE usable AND split = 'train' GROUP BY county_id)
    SELECT block_id, county_id, prediction, coalesce(n, 0) AS n_calibration,
           prediction - margin AS lo, prediction + margin AS hi,
           IF(split = 'test', error <= margin + 1e-9, NULL) AS covered
    FROM valued LEFT JOIN margins ON county IS NOT DISTINCT FROM county_id"""

SAVED_FOREST_IMPORTANCES_SQL = f"""
    WITH counted AS (
        SELECT tree_id, feature,
               gain * n_rows / sum(gain * n_rows) OVER (PARTITION BY tree_id) AS share
        FROM saved_forest
        WHERE feature IN {names(FEATURES)} AND isfinite(gain) AND gain > 0 AND n_rows > 0),
    features AS (
        SELECT feature,
               coalesce(sum(share) / (SELECT count(DISTINCT tree_id) FROM counted), 0)
                   AS importance,
               count(share) AS n_nodes
        FROM {names(FEATURES, "feature")} LEFT JOIN counted USING (feature) GROUP BY feature)
    SELECT *, row_number() OVER (ORDER BY round(importance, 9) DESC, feature)::INTEGER AS rank_no
    FROM features"""

PARTIAL_DEPENDENCE_SQL = f"""
    WITH RECURSIVE {BLOCKS},
    variants AS MATERIALIZED (
        SELECT *, row_number() OVER () AS variant_id
        FROM (SELECT * EXCLUDE (med_inc), unnest(range(1, 16, 2))::DOUBLE AS med_inc
              FROM blocks WHERE scorable)),
    {forest_scoring_ctes("variants", "variant_id")}
    SELECT med_inc::INTEGER AS med_inc, count(prediction) AS n, avg(prediction) AS mean_prediction,
           min(prediction) AS min_prediction, max(prediction) AS max_prediction
    FROM (SELECT unnest(range(1, 16, 2)) AS med_inc) LEFT JOIN scored USING (med_inc)
    GROUP BY ALL"""

FOREST_ERROR_BY_TREE_COUNT_SQL = f"""
    WITH RECURSIVE {SCORED_BLOCKS},
    staged AS (
        SELECT count(*) OVER so_far::INTEGER AS n_trees,
               med_house_val - avg(vote) OVER so_far AS error
        FROM votes JOIN blocks ON block_id = row_key WHERE usable
        WINDOW so_far AS (PARTITION BY row_key ORDER BY tree_id))
    SELECT n_trees, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM staged GROUP BY ALL"""

ERROR_BY_ZONE_AND_COUNTY_SQL = f"""
    WITH RECURSIVE {SCORED_BLOCKS},
    located AS (
        SELECT coalesce(zone_name, 'unknown') AS zone_name, county_id, med_house_val, prediction
        FROM scored LEFT JOIN counties USING (county_id) WHERE usable AND prediction IS NOT NULL)
    SELECT CASE grouping(zone_name, county_id) WHEN 0 THEN 'county' WHEN 1 THEN 'zone' ELSE 'all'
               END AS grain,
           zone_name, county_id, count(*) AS n, avg(prediction - med_house_val) AS bias,
           {error_metrics("med_house_val", "prediction")}
    FROM located GROUP BY ROLLUP (zone_name, county_id) HAVING count(*) > 0"""

WORST_ERRORS_PER_COUNTY_SQL = f"""
    WITH RECURSIVE {SCORED_BLOCKS}
    SELECT block_id, county_id,
           row_number() OVER (
               PARTITION BY county_id
               ORDER BY round(abs(med_house_val - prediction), 9) DESC, block_id
           )::INTEGER AS rank_no,
           med_house_val AS actual, prediction
    FROM scored WHERE usable AND prediction IS NOT NULL QUALIFY rank_no <= 10"""
