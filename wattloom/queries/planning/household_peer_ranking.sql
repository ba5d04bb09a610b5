WITH months AS (
    SELECT household_id, strftime(timestamp, '%Y-%m') AS month, city, house_type,
        round((sum(units_consumed) / count(DISTINCT timestamp::DATE))::DECIMAL(38, 9), 3)::DOUBLE AS daily_kwh
    FROM {imputed_readings}
    WHERE city IS NOT NULL AND house_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER alike AS peers, median(daily_kwh) OVER alike AS peer_median_kwh,
    rank() OVER (alike ORDER BY daily_kwh DESC) AS usage_rank
FROM months
WINDOW alike AS (PARTITION BY city, house_type, month)
