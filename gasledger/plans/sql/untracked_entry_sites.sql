-- uses: current_rows
SELECT pubob_id, description, count(mcm) AS days_with_data,
       count(*) FILTER (mcm <> 0) AS days_flowing, avg(mcm) AS mean_mcm,
       max(gas_day) FILTER (mcm IS NOT NULL) AS last_day
FROM gas_catalogue LEFT JOIN current_rows USING (pubob_id)
WHERE category = 'Supplies'
  AND description ILIKE '%system entry volume%'
  AND pubob_id NOT IN (SELECT pubob_id FROM site_lists)
GROUP BY ALL
