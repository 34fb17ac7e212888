-- The distinct members of the models whose modes are all known.
SELECT DISTINCT *
FROM balance_models
WHERE model_name NOT IN (
    SELECT model_name
    FROM balance_models
    WHERE agg_mode NOT IN ('sum', 'sign_positive', 'sign_negative'))
