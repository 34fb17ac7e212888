-- uses: model_balances
SELECT * REPLACE (round(total_supply, 6) AS total_supply,
                  round(total_demand, 6) AS total_demand,
                  round(balance_mcm, 6) AS balance_mcm)
FROM model_balances
