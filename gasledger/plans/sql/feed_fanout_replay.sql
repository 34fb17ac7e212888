-- uses: active_items, gas_response_validation
WITH requests AS (
    SELECT date_to AS run_day, pubob_id, count(response_id) AS attempts,
           max(response_id) AS response_id
    FROM (SELECT DISTINCT date_to, a.pubob_id
          FROM (SELECT DISTINCT date_to FROM gas_responses), active_items a)
    LEFT JOIN gas_responses USING (date_to, pubob_id)
    GROUP BY ALL
)
SELECT r.*, coalesce(outcome, 'unanswered') AS outcome, coalesce(records, 0) AS records
FROM requests r LEFT JOIN gas_response_validation USING (response_id)
