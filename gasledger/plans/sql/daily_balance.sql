-- uses: model_balances
SELECT * EXCLUDE (model_name) FROM model_balances WHERE model_name = 'default'
