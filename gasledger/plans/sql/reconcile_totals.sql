-- uses: current_rows, member_links
WITH parts AS (
    SELECT total_id, gas_day, sum(mcm) AS parts_mcm, count(*) AS reporting
    FROM member_links JOIN current_rows ON pubob_id = member_id
    WHERE mcm IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT pubob_id AS total_id, gas_day, mcm FROM current_rows WHERE mcm IS NOT NULL
)
SELECT total_id, gas_day, round(mcm, 6) AS total_mcm, round(parts_mcm, 6) AS members_mcm,
       round(mcm - parts_mcm, 6) AS difference_mcm, members,
       coalesce(reporting, 0) AS reporting_members,
       CASE WHEN mcm IS NULL THEN 'no_total'
            WHEN parts_mcm IS NULL THEN 'no_members'
            WHEN abs(mcm - parts_mcm) <= 0.00005 + 0.01 * abs(mcm) THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM parts
FULL JOIN totals USING (total_id, gas_day)
JOIN (SELECT total_id, count(*) AS members FROM member_links GROUP BY ALL) USING (total_id)
