"""DuckDB reference query for the final output of the `late_labels` job."""

from tabreg.plans.shared_sql import SCORED_READINGS

LATE_LABEL_PAIRS_SQL = f"""
    WITH RECURSIVE {SCORED_READINGS}
    SELECT DISTINCT ON (request.record_id)
           request.record_id, request.block_id, request.prediction,
           answer.record_id AS answer_record_id, answer.med_house_val AS actual
    FROM scored request JOIN readings answer USING (block_id)
    WHERE request.prediction IS NOT NULL AND NOT request.usable AND isfinite(answer.med_house_val)
      AND epoch_us(answer.received_at) - epoch_us(request.received_at) BETWEEN 1 AND 720 * 3600e6
    ORDER BY answer.received_at, answer.record_id"""
