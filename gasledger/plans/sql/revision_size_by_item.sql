-- uses: converted_log, current_rows
WITH changes AS (
    SELECT gas_day, pubob_id, round(c.mcm - r.mcm, 6) AS change
    FROM converted_log r JOIN current_rows c USING (gas_day, pubob_id)
    QUALIFY row_number() OVER (
        PARTITION BY gas_day, pubob_id
        ORDER BY r.applicable_at NULLS FIRST, r.generated_time NULLS FIRST, r.row_id) = 1
)
SELECT pubob_id, count(*) AS figures, count(*) FILTER (change <> 0) AS changed_figures,
       round(sum(change), 6) AS net_change_mcm, avg(abs(change)) AS mean_abs_change_mcm,
       max(abs(change)) AS max_abs_change_mcm,
       first(gas_day ORDER BY abs(change) DESC, gas_day) AS worst_day
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
