-- uses: valid_members
WITH delays AS (
    SELECT gas_day, component, side, min(timezone('UTC', ingested_at)::DATE) - gas_day AS delay,
           rank() OVER (PARTITION BY gas_day ORDER BY delay DESC) = 1 AS came_last,
           count(*) OVER (PARTITION BY gas_day) AS arrived
    FROM gas_revisions JOIN valid_members USING (pubob_id)
    WHERE model_name = 'default' AND gas_day IS NOT NULL
    GROUP BY gas_day, component, side
), overall AS (
    SELECT count(DISTINCT gas_day) AS all_days, count(DISTINCT (component, side)) AS expected
    FROM delays
)
SELECT component, side, count(*) AS days, all_days - count(*) AS days_missing,
       median(delay) AS usual_delay_days, max(delay)::INT AS longest_delay_days,
       count(*) FILTER (came_last AND arrived = expected) AS days_last
FROM delays, overall
GROUP BY component, side, all_days
