-- The breakdown with the entry total split by origin, unrounded.
-- uses: component_breakdown, list_volumes
WITH totals AS (
    SELECT gas_day, volume_mcm,
           coalesce(sum(mcm) FILTER (list_name = 'UKCS production'), 0) AS domestic,
           coalesce(sum(mcm) FILTER (list_name = 'Norway (Langeled)'), 0) AS imported
    FROM component_breakdown LEFT JOIN list_volumes USING (gas_day)
    WHERE component = 'Subterminal entry (UKCS + Norway)' AND side = 'supply'
    GROUP BY ALL
)
FROM component_breakdown WHERE component <> 'Subterminal entry (UKCS + Norway)' OR side <> 'supply'
UNION ALL SELECT gas_day, 'UKCS production', 'supply', domestic FROM totals
UNION ALL SELECT gas_day, 'Norway (Langeled)', 'supply', imported FROM totals
UNION ALL
SELECT gas_day, 'Other entry sites', 'supply',
       if(volume_mcm - domestic - imported < 1e-9, 0, volume_mcm - domestic - imported)
FROM totals
