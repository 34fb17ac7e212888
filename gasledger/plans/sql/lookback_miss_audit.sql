-- uses: first_copies
SELECT category, lookback_days, count(*) AS revisions,
       count(DISTINCT (gas_day, pubob_id)) AS figures,
       count(*) FILTER (applicable_at::DATE - gas_day > lookback_days) AS missed_revisions,
       count(DISTINCT (gas_day, pubob_id)) FILTER (applicable_at::DATE - gas_day > lookback_days)
           AS stale_figures
FROM first_copies LEFT JOIN gas_catalogue USING (pubob_id),
     unnest([1, 3, 7, 14, 30]) settings(lookback_days)
WHERE gas_day IS NOT NULL AND applicable_at IS NOT NULL
GROUP BY ALL
