-- uses: current_rows, valid_members, component_breakdown, daily_balance
WITH restated AS (
    SELECT row_id, gas_day, pubob_id,
           CASE WHEN mcm IS NULL THEN NULL
                WHEN unit_key LIKE 'kwh%' THEN amount / 11000000
                WHEN unit_key LIKE 'gwh%' THEN amount / 11
                ELSE amount END AS new_mcm
    FROM converted_log
), parts AS (
    SELECT gas_day, component, side, tier,
           CASE WHEN tier <> 0 OR agg_mode = 'sum' THEN coalesce(new_mcm, 0)
                WHEN agg_mode = 'sign_positive' AND new_mcm > 0 THEN new_mcm
                WHEN agg_mode = 'sign_negative' AND new_mcm < 0 THEN -new_mcm END AS part
    FROM restated JOIN valid_members USING (pubob_id)
    WHERE model_name = 'default' AND part IS NOT NULL
      AND row_id IN (SELECT row_id FROM current_rows)
), volumes AS (
    SELECT gas_day, component, side, coalesce(sum(part) FILTER (tier = 0), sum(part)) AS volume
    FROM parts
    GROUP BY ALL
), balances AS (
    SELECT gas_day,
           coalesce(sum(volume) FILTER (side = 'supply'), 0)
               - coalesce(sum(volume) FILTER (side = 'demand'), 0) AS balance
    FROM volumes
    GROUP BY ALL
)
SELECT gas_day, component, side, volume_mcm AS old_volume_mcm, volume AS volume_mcm,
       balance AS balance_mcm, status AS old_status,
       CASE WHEN balance > 5 THEN 'surplus'
            WHEN balance < -3 THEN 'deficit'
            ELSE 'balanced' END AS status,
       complete, log_mcm
FROM volumes
JOIN component_breakdown USING (gas_day, component, side)
JOIN balances USING (gas_day)
JOIN daily_balance USING (gas_day)
JOIN (SELECT gas_day, sum(new_mcm) AS log_mcm FROM restated GROUP BY ALL) USING (gas_day)
