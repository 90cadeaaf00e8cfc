"""DuckDB SQL for the expected results of the jobs in `valuations`."""

from tabreg.plans.shared_sql import SCORED_READINGS, utc

SCORED_FEED_SQL = f"""
    WITH RECURSIVE {SCORED_READINGS}
    SELECT record_id, block_id, IF(prediction IS NULL, 'invalid', 'scored') AS status, prediction
    FROM scored"""

BLOCK_VALUES_SQL = f"""
    WITH RECURSIVE {SCORED_READINGS}
    SELECT DISTINCT ON (block_id)
           block_id, record_id, {utc("surveyed_at")} AS surveyed_at, prediction
    FROM scored WHERE prediction IS NOT NULL
    ORDER BY scored.surveyed_at DESC NULLS LAST, record_id DESC"""
