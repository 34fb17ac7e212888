-- uses: active_items, first_copies
WITH rates AS (
    SELECT pubob_id, frequency, count(gas_day) AS revisions,
           coalesce(revisions / (SELECT max(gas_day) - min(gas_day) + 1 FROM gas_revisions), 0)
               AS observed_per_day,
           CASE WHEN frequency = 'Daily' THEN 1
                WHEN frequency LIKE 'Monthly%' THEN 1 / 30
                ELSE 1440 / nullif(try_cast(
                    regexp_extract(frequency, '^Cyclic every (\d+) minutes$', 1) AS DOUBLE), 0)
           END AS expected_per_day
    FROM active_items LEFT JOIN first_copies USING (pubob_id)
    GROUP BY pubob_id, frequency
)
SELECT *,
       CASE WHEN revisions = 0 THEN 'silent'
            WHEN expected_per_day IS NULL THEN 'unscheduled'
            WHEN observed_per_day > 2 * expected_per_day THEN 'too_many'
            WHEN observed_per_day < 0.5 * expected_per_day THEN 'too_few'
            ELSE 'ok' END AS verdict
FROM rates
