-- uses: member_links
WITH RECURSIVE covered AS (
    SELECT model_name, component, side, pubob_id AS entry_id, pubob_id
    FROM balance_models
    WHERE tier = 0
    UNION
    SELECT model_name, component, side, entry_id, member_id
    FROM covered JOIN member_links ON total_id = pubob_id
)
SELECT model_name, pubob_id, count(*) AS entries,
       list_sort(list(DISTINCT component)) AS components,
       bool_or(side = 'supply') AND bool_or(side = 'demand') AS both_sides
FROM covered
GROUP BY ALL
HAVING entries >= 2
