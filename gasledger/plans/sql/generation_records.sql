-- Every record of every generation response, typed where it is readable.
-- uses: generation_bodies
WITH texts AS (
    SELECT response_id, record_no::INT AS record_no,
           record ->> 'settlementDate' AS date_text,
           record ->> 'settlementPeriod' AS period_text,
           record ->> 'fuelType' AS fuel_type,
           trim(record ->> 'generation', ' ') AS power_text,
           [record ->> 'startTime', record ->> 'publishTime'] AS time_texts
    FROM (SELECT response_id, unnest(records) AS record,
                 generate_subscripts(records, 1) AS record_no
          FROM generation_bodies)
)
SELECT *,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(date_text AS DATE) END AS settlement_date,
       CASE WHEN regexp_full_match(period_text, '-?\d+')
            THEN try_cast(period_text AS INT) END AS settlement_period,
       CASE WHEN regexp_full_match(power_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(power_text AS DOUBLE) END AS generation_mw,
       [CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T[\d:.]+(Z|[+-][\d:]+)')
             THEN try_cast(t AS TIMESTAMPTZ) END
        FOR t IN time_texts] AS times
FROM texts
