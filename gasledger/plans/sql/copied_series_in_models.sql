-- uses: matching_series_groups, current_rows
WITH used AS (
    FROM (SELECT DISTINCT model_name, pubob_id FROM balance_models WHERE tier = 0)
    JOIN matching_series_groups USING (pubob_id)
), doubled AS (
    SELECT DISTINCT model_name, pubob_id, true AS counts_twice
    FROM used JOIN current_rows USING (pubob_id)
    WHERE mcm <> 0
    QUALIFY count(*) OVER (PARTITION BY model_name, group_id, gas_day) > 1
)
SELECT model_name, pubob_id, group_id, group_size,
       count(*) OVER (PARTITION BY model_name, group_id) AS copies_used,
       coalesce(counts_twice, false) AS counts_twice
FROM used LEFT JOIN doubled USING (model_name, pubob_id)
