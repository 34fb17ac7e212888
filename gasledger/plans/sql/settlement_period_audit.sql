-- uses: current_readings
WITH readings AS (
    SELECT *, epoch(timezone('Europe/London', settlement_date::TIMESTAMP)) AS midnight,
           ((epoch(timezone('Europe/London', (settlement_date + 1)::TIMESTAMP)) - midnight)
            / 1800)::INT AS expected_periods,
           settlement_period BETWEEN 1 AND expected_periods AS in_range
    FROM current_readings
    WHERE settlement_date IS NOT NULL
), days AS (
    SELECT settlement_date, fuel_type, expected_periods, list(settlement_period) AS seen,
           count(*) FILTER (NOT in_range) AS out_of_range,
           count(*) FILTER (in_range AND epoch(start_time)
                            IS DISTINCT FROM midnight + (settlement_period - 1.0) * 1800)
               AS wrong_start
    FROM readings
    GROUP BY ALL
)
SELECT settlement_date, fuel_type, expected_periods,
       [p::INT FOR p IN generate_series(1, expected_periods) IF NOT list_contains(seen, p)]
           AS missing_periods,
       out_of_range, wrong_start
FROM days
