-- What each member of a valid model adds to its component on each day.
-- uses: current_rows, valid_members
SELECT model_name, gas_day, component, side, tier,
       CASE WHEN tier <> 0 OR agg_mode = 'sum' THEN coalesce(mcm, 0) ELSE abs(mcm) END AS mcm
FROM current_rows JOIN valid_members USING (pubob_id)
WHERE tier <> 0
   OR agg_mode = 'sum'
   OR agg_mode = 'sign_positive' AND mcm > 0
   OR agg_mode = 'sign_negative' AND mcm < 0
