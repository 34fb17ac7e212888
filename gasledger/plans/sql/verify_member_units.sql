-- uses: current_rows, member_links
WITH figures AS (
    SELECT total_id, member_id, gas_day, amount, mcm,
           coalesce(sum(mcm) OVER (PARTITION BY total_id, gas_day
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0)
               AS others
    FROM member_links JOIN current_rows ON pubob_id = member_id
    WHERE total_id <> member_id
), tested AS (
    SELECT total_id, member_id,
           [abs(volume - (total.mcm - own.others)) <= 0.1 * abs(volume)
            FOR volume IN [own.amount / 11160000, own.amount / 11.16, own.amount, own.mcm]] AS fits
    FROM figures AS own
    JOIN current_rows AS total ON total.pubob_id = total_id AND total.gas_day = own.gas_day
    WHERE total.mcm IS NOT NULL AND own.amount <> 0
)
SELECT total_id, member_id, count(*) AS tested_days,
       count(*) FILTER (fits[1]) AS kwh_days, count(*) FILTER (fits[2]) AS gwh_days,
       count(*) FILTER (fits[3]) AS mcm_days, count(*) FILTER (fits[4]) AS stored_unit_days,
       CASE WHEN kwh_days > tested_days / 2 THEN 'kwh'
            WHEN gwh_days > tested_days / 2 THEN 'gwh'
            WHEN mcm_days > tested_days / 2 THEN 'mcm' END AS inferred_unit
FROM tested
GROUP BY total_id, member_id
