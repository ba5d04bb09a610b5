WITH readings AS (
    SELECT *, timestamp::DATE AS date FROM {imputed_readings}
    WHERE timestamp::DATE BETWEEN '2023-12-25' AND '2024-03-03'
), calendar AS (
    SELECT meter_id, unnest(generate_series(min(date), DATE '2024-03-03', INTERVAL 1 DAY))::DATE AS date
    FROM readings
    GROUP BY meter_id
)
SELECT meter_id, date, count(timestamp) AS readings, count(DISTINCT hour(timestamp))::INTEGER AS hours_received,
    (count(DISTINCT hour(timestamp)) FILTER (is_valid))::INTEGER AS hours_valid, hours_valid / 24 AS completeness
FROM calendar LEFT JOIN readings USING (meter_id, date)
GROUP BY meter_id, date
