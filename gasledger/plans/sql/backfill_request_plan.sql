-- uses: active_items
WITH period AS (
    SELECT unnest(generate_series(min(gas_day), max(gas_day), INTERVAL 1 DAY))::DATE AS gas_day
    FROM gas_revisions
), gaps AS (
    SELECT *, gas_day - row_number() OVER (PARTITION BY pubob_id ORDER BY gas_day)::INT AS run
    FROM (SELECT pubob_id, gas_day FROM active_items, period WHERE frequency = 'Daily'
          EXCEPT
          SELECT pubob_id, gas_day FROM gas_revisions)
)
SELECT pubob_id, min(gas_day) AS date_from, max(gas_day) AS date_to, count(*)::INT AS missing_days
FROM gaps
GROUP BY pubob_id, run
