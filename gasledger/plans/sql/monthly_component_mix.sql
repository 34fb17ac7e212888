-- uses: component_breakdown, daily_balance
WITH months AS (
    SELECT date_trunc('month', gas_day)::DATE AS month_start, side, component,
           count(*) AS days,
           sum(volume_mcm) AS total,
           first(gas_day ORDER BY round(volume_mcm, 6) DESC, gas_day) AS peak_day,
           max(round(volume_mcm, 6)) AS peak_mcm
    FROM component_breakdown JOIN daily_balance USING (gas_day)
    WHERE complete
    GROUP BY ALL
)
SELECT month_start, side, component, days, total AS volume_mcm,
       total / nullif(sum(total) OVER (PARTITION BY month_start, side), 0) AS share,
       peak_day, peak_mcm
FROM months
