-- Gas burned for power and gas-fired generation, for every gas day that has either.
-- uses: component_breakdown, gas_fired_readings
SELECT gas_day, volume_mcm AS gas_mcm, electricity_gwh, readings,
       coalesce(starts, 0) AS half_hours,
       half_hours * 1800 = epoch(timezone('Europe/London', gas_day + 1 + TIME '06:00'))
                           - epoch(timezone('Europe/London', gas_day + TIME '06:00')) AS is_whole
FROM (FROM component_breakdown WHERE component = 'Power generation' AND side = 'demand')
FULL JOIN (SELECT gas_day, sum(generation_mw) / 2000 AS electricity_gwh, count(*) AS readings,
                  count(DISTINCT start_time) AS starts
           FROM gas_fired_readings
           GROUP BY ALL) USING (gas_day)
