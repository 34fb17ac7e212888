-- uses: current_rows
SELECT pubob_id, date_trunc('month', gas_day)::DATE AS month_start, value_type,
       CASE value_type WHEN 'flow' THEN 'sum' WHEN 'stock' THEN 'last' ELSE 'mean' END AS method,
       if(value_type IN ('flow', 'stock'), count(mcm), count(amount)) AS days,
       CASE value_type WHEN 'flow' THEN sum(mcm)
                       WHEN 'stock' THEN arg_max(mcm, gas_day) FILTER (mcm IS NOT NULL)
                       ELSE avg(amount) END AS monthly_value
FROM current_rows JOIN gas_catalogue USING (pubob_id)
GROUP BY pubob_id, month_start, value_type
