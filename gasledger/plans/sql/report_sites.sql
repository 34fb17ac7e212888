-- uses: ranked_drilldown, daily_balance
FROM ranked_drilldown SEMI JOIN daily_balance USING (gas_day)
