-- uses: first_copies, first_feed_revisions
WITH offered AS (
    SELECT gas_day, pubob_id, applicable_at, generated_time, value_raw, unit_raw,
           mcm AS value_mcm, quality_indicator, ingested_at, updated_at, 1 AS turn
    FROM first_copies
    UNION ALL
    SELECT * EXCLUDE (response_id), ingested_at, 2 FROM first_feed_revisions
), kept AS (
    FROM offered
    QUALIFY turn = min(turn) OVER (PARTITION BY gas_day, pubob_id, applicable_at, generated_time)
)
SELECT * EXCLUDE (ingested_at, updated_at, turn),
       gas_day IS NOT NULL AND row_number() OVER (
           PARTITION BY gas_day, pubob_id
           ORDER BY applicable_at DESC NULLS LAST, generated_time DESC NULLS LAST) = 1 AS is_latest,
       timezone('Europe/London', gas_day + TIME '06:00') AS gas_day_start_utc,
       timezone('Europe/London', gas_day + 1 + TIME '06:00') AS gas_day_end_utc,
       ingested_at, updated_at
FROM kept
