-- uses: figures_as_of, valid_members, contributions
WITH past_parts AS (
    SELECT gas_day, component, side, tier,
           CASE WHEN tier <> 0 OR agg_mode = 'sum' THEN coalesce(then_mcm, 0)
                WHEN agg_mode = 'sign_positive' AND then_mcm > 0 THEN then_mcm
                WHEN agg_mode = 'sign_negative' AND then_mcm < 0 THEN -then_mcm END AS mcm
    FROM figures_as_of JOIN valid_members USING (pubob_id)
    WHERE model_name = 'default' AND mcm IS NOT NULL
), past AS (
    SELECT gas_day, component, side, coalesce(sum(mcm) FILTER (tier = 0), sum(mcm)) AS volume,
           bool_or(tier = 0) AS official
    FROM past_parts
    GROUP BY ALL
), present AS (
    SELECT gas_day, component, side, coalesce(sum(mcm) FILTER (tier = 0), sum(mcm)) AS volume,
           bool_or(tier = 0) AS official
    FROM contributions
    WHERE model_name = 'default'
    GROUP BY ALL
)
SELECT gas_day, component, side, round(a.volume, 6) AS then_mcm, round(b.volume, 6) AS now_mcm,
       round(coalesce(b.volume, 0) - coalesce(a.volume, 0), 6)
       * CASE side WHEN 'supply' THEN 1 WHEN 'demand' THEN -1 ELSE 0 END AS balance_effect_mcm,
       CASE WHEN a.volume IS NULL THEN 'appeared'
            WHEN b.volume IS NULL THEN 'vanished'
            WHEN a.official <> b.official THEN 'changed_source'
            ELSE 'revised' END AS cause
FROM past a FULL JOIN present b USING (gas_day, component, side)
WHERE gas_day IN (SELECT gas_day FROM past)
  AND round(coalesce(b.volume, 0) - coalesce(a.volume, 0), 6) <> 0
