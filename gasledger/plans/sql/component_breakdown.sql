-- uses: model_breakdowns
SELECT * EXCLUDE (model_name) FROM model_breakdowns WHERE model_name = 'default'
