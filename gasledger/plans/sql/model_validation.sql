-- uses: converted_log, active_items
SELECT model_name,
       count(DISTINCT component) AS components,
       count(DISTINCT pubob_id) AS members,
       (SELECT count(*) FROM balance_models a WHERE a.model_name = m.model_name) - count(*)
           AS repeated_rows,
       count(*) FILTER (agg_mode NOT IN ('sum', 'sign_positive', 'sign_negative')) AS unknown_modes,
       count(*) FILTER (side NOT IN ('supply', 'demand')) AS unknown_sides,
       count(DISTINCT pubob_id) FILTER (pubob_id NOT IN (SELECT pubob_id FROM active_items))
           AS inactive_members,
       count(DISTINCT pubob_id)
           FILTER (pubob_id NOT IN (SELECT pubob_id FROM converted_log WHERE mcm IS NOT NULL))
           AS silent_members,
       unknown_modes = 0 AS valid
FROM (SELECT DISTINCT * FROM balance_models) m
GROUP BY model_name
