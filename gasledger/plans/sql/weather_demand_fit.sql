-- uses: current_rows
SELECT l.pubob_id, linked_id AS weather_id, count(*) AS days,
       regr_slope(d.mcm, w.amount) AS slope, regr_intercept(d.mcm, w.amount) AS intercept,
       CASE WHEN count(DISTINCT d.mcm) > 1 THEN corr(d.mcm, w.amount) ** 2 END AS r_squared
FROM (SELECT DISTINCT * FROM series_links WHERE link_kind = 'weather') l
JOIN current_rows d ON d.pubob_id = l.pubob_id
JOIN current_rows w ON w.pubob_id = linked_id AND w.gas_day = d.gas_day
WHERE d.mcm IS NOT NULL AND w.amount IS NOT NULL
GROUP BY ALL
HAVING days >= 10 AND count(DISTINCT w.amount) > 1
