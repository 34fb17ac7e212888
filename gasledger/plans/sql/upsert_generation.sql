-- uses: dated_readings
SELECT settlement_date, settlement_period, fuel_type, generation_mw, start_time, publish_time,
       gas_day, min(written_at) OVER same_key AS ingested_at, written_at AS updated_at
FROM (SELECT *, if(fetched_at < TIMESTAMPTZ '2026-03-31 00:00:00+00',
                   TIMESTAMPTZ '2026-04-01 00:00:00+00',
                   TIMESTAMPTZ '2026-04-02 00:00:00+00') AS written_at
      FROM dated_readings)
WINDOW same_key AS (PARTITION BY settlement_date, settlement_period, fuel_type)
QUALIFY row_number() OVER (same_key ORDER BY written_at DESC, reading_id DESC) = 1
