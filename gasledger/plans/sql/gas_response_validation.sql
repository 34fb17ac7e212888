-- uses: gas_response_lines
WITH bodies AS (
    SELECT response_id, count(*) AS lines, bool_and(has_header) AS has_header,
           bool_or(time_texts[1] <> '' AND times[1] IS NULL
                   OR time_texts[2] <> '' AND times[2] IS NULL) AS has_bad_date
    FROM gas_response_lines
    GROUP BY ALL
)
SELECT response_id, pubob_id,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'fetch_failed'
            WHEN lines IS NULL THEN 'no_data'
            WHEN NOT has_header THEN 'bad_header'
            WHEN has_bad_date THEN 'bad_date'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', lines, 0) AS records
FROM gas_responses LEFT JOIN bodies USING (response_id)
