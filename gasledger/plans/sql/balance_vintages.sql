-- uses: converted_log, valid_members, daily_balance
WITH known AS (
    SELECT age_days, gas_day, pubob_id, mcm
    FROM converted_log, unnest([1, 2, 3, 7, 30]) ages(age_days)
    WHERE timezone('UTC', ingested_at)::DATE <= gas_day + age_days
    QUALIFY row_number() OVER (
        PARTITION BY age_days, gas_day, pubob_id
        ORDER BY applicable_at DESC NULLS LAST, generated_time DESC NULLS LAST, row_id DESC) = 1
), parts AS (
    SELECT age_days, gas_day, component, side, tier,
           CASE WHEN tier <> 0 OR agg_mode = 'sum' THEN coalesce(mcm, 0)
                WHEN agg_mode = 'sign_positive' AND mcm > 0 THEN mcm
                WHEN agg_mode = 'sign_negative' AND mcm < 0 THEN -mcm END AS part
    FROM known JOIN valid_members USING (pubob_id)
    WHERE model_name = 'default' AND part IS NOT NULL
), volumes AS (
    SELECT age_days, gas_day, component, side,
           coalesce(sum(part) FILTER (tier = 0), sum(part)) AS volume
    FROM parts
    GROUP BY ALL
), days AS (
    SELECT age_days, gas_day, count(DISTINCT component) AS present,
           coalesce(sum(volume) FILTER (side = 'supply'), 0)
           - coalesce(sum(volume) FILTER (side = 'demand'), 0) AS net
    FROM volumes
    GROUP BY ALL
)
SELECT age_days, gas_day, net AS balance_mcm,
       CASE WHEN net > 2 THEN 'surplus' WHEN net < -2 THEN 'deficit' ELSE 'balanced' END AS status,
       present = (SELECT count(DISTINCT component) FROM volumes v WHERE v.age_days = d.age_days)
           AS complete,
       f.status AS final_status,
       round(f.balance_mcm - net, 6) AS restated_mcm
FROM days d LEFT JOIN daily_balance f USING (gas_day)
