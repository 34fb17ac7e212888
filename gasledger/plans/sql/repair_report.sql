-- uses: converted_log
SELECT unit_key, count(*) AS row_count, count(DISTINCT unit_raw) AS spellings,
       count(*) - count(value_mcm) AS null_before, count(*) - count(mcm) AS null_after,
       null_before - null_after AS repaired
FROM converted_log
GROUP BY ROLLUP (unit_key)
