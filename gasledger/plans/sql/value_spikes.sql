-- uses: current_rows
SELECT f.pubob_id, f.gas_day, f.mcm AS value_mcm, median(abs(n.mcm)) AS usual_mcm,
       count(*) AS neighbours, abs(f.mcm) / usual_mcm AS ratio
FROM current_rows f
JOIN current_rows n ON n.pubob_id = f.pubob_id AND abs(n.gas_day - f.gas_day) BETWEEN 1 AND 14
WHERE f.mcm <> 0 AND n.mcm <> 0
GROUP BY f.pubob_id, f.gas_day, f.mcm
HAVING neighbours >= 5 AND ratio > 10
