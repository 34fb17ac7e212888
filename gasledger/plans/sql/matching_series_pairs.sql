-- Rounding goes through a decimal so that a tie always rounds away from zero.
-- uses: current_rows
WITH flows AS (
    SELECT pubob_id, gas_day, round(mcm::VARCHAR::DECIMAL(38, 20), 5) AS flow
    FROM current_rows
    WHERE flow <> 0
), weeks AS (
    SELECT a.pubob_id AS id_a, b.pubob_id AS id_b, date_trunc('week', gas_day)::DATE AS week
    FROM flows a JOIN flows b USING (gas_day, flow)
    WHERE a.pubob_id < b.pubob_id
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT id_a, id_b, count(*) AS matching_weeks, min(week) AS first_week, max(week) AS last_week
FROM weeks
GROUP BY ALL
HAVING matching_weeks >= 2
