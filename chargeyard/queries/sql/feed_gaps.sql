SELECT
    feed,
    source_id,
    covered + to_minutes(step) AS gap_start,
    lead(covered) OVER (PARTITION BY feed, source_id ORDER BY covered) AS gap_end,
    date_diff('minute', gap_start, gap_end) // step AS missing_intervals
FROM (
    SELECT DISTINCT
        feed,
        source_id,
        CASE feed WHEN 'weather' THEN 15 ELSE 5 END AS step,
        time_bucket(to_minutes(step), reading_timestamp) AS covered
    FROM stg_feeds_incremental
    WHERE source_id IS NOT NULL AND reading_timestamp IS NOT NULL
)
QUALIFY gap_end > gap_start
