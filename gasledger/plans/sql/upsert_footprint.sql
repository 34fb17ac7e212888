-- uses: refresh_generation, generation_feed_scan
SELECT settlement_date, count(*) AS readings,
       EXISTS (FROM generation_feed_scan s
               WHERE s.fuel_type IN ('CCGT', 'OCGT')
                 AND s.settlement_date IS NOT DISTINCT FROM stored.settlement_date) AS rewritten
FROM refresh_generation stored
GROUP BY settlement_date
