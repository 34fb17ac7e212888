-- The data lines of every gas response, with their fields as text and, where readable, typed.
WITH bodies AS (
    SELECT response_id,
           [line FOR line IN regexp_split_to_array(body, '\r?\n') IF trim(line, ' ') <> ''] AS lines
    FROM gas_responses
), cells AS (
    SELECT response_id, (line_no - 1)::INT AS record_no,
           [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM (SELECT response_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM bodies)
), headers AS (
    SELECT response_id, [trim(cell, ' ') FOR cell IN cells] AS names FROM cells WHERE record_no = 0
), texts AS (
    SELECT response_id, record_no,
           list_has_all(names, ['Applicable For', 'Applicable At', 'Value', 'Generated Time'])
               AS has_header,
           [trim(cells[list_position(names, name)], ' ')
            FOR name IN ['Applicable For', 'Applicable At', 'Generated Time']] AS time_texts,
           trim(cells[list_position(names, 'Value')], ' ') AS value_text,
           nullif(cells[list_position(names, 'Quality Indicator')], '') AS quality_indicator
    FROM cells JOIN headers USING (response_id)
    WHERE record_no > 0
)
SELECT *,
       [CASE WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
             THEN try_strptime(t, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END
        FOR t IN time_texts] AS times,
       CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(value_text AS DOUBLE) END AS value_raw
FROM texts
