-- uses: contributions, valid_members
SELECT model_name, component, side, gas_day,
       round(sum(mcm) FILTER (tier = 0), 6) AS official_mcm,
       round(sum(mcm) FILTER (tier <> 0), 6) AS sites_mcm,
       CASE WHEN official_mcm IS NULL THEN 'fallback' ELSE 'official' END AS source,
       coalesce(official_mcm = 0 AND sites_mcm <> 0, false) AS masked
FROM contributions
SEMI JOIN (FROM valid_members WHERE tier <> 0) USING (model_name, component, side)
GROUP BY model_name, component, side, gas_day
