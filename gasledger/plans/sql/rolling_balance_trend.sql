-- uses: daily_balance
SELECT gas_day, balance_mcm, status, complete,
       (SELECT avg(e.balance_mcm) FROM daily_balance e
        WHERE e.complete AND e.gas_day BETWEEN b.gas_day - 6 AND b.gas_day) AS mean_7d_mcm,
       (SELECT coalesce(sum(e.balance_mcm), 0) FROM daily_balance e
        WHERE e.complete AND e.gas_day <= b.gas_day) AS running_mcm,
       CASE WHEN complete THEN gas_day + 1 - (
           SELECT max(s.gas_day)
           FROM daily_balance s
           WHERE s.gas_day <= b.gas_day AND NOT EXISTS (
               FROM daily_balance p
               WHERE p.gas_day = s.gas_day - 1 AND p.complete AND p.status = s.status))
       ELSE 0 END::INT AS streak_days
FROM daily_balance b
