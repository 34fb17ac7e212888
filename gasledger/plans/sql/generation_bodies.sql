-- Whether each generation response is one JSON object or array, and its records if it has any.
SELECT response_id, http_status,
       coalesce(json_type(document) IN ('OBJECT', 'ARRAY'), false) AS is_json,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
       END AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM generation_responses)
