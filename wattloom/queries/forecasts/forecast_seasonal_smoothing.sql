WITH RECURSIVE totals AS MATERIALIZED {daily_totals},
states AS (
    SELECT meter_id, 7::BIGINT AS step, max(date) AS date, avg(total_kwh) AS level,
        [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS offsets
    FROM totals
    WHERE totals.step <= 7
    GROUP BY meter_id
    UNION ALL
    SELECT meter_id, step, date, level,
        [if(day = isodow(date), 0.2 * (total_kwh - level) + 0.8 * offsets[day], offsets[day]) FOR day IN range(1, 8)]
    FROM (
        SELECT totals.*, offsets, 0.3 * (total_kwh - offsets[isodow(totals.date)]) + 0.7 * states.level AS level
        FROM states JOIN totals ON totals.meter_id = states.meter_id AND totals.step = states.step + 1
    )
), fitted AS (
    SELECT * FROM states WHERE step >= 14 QUALIFY step = max(step) OVER (PARTITION BY meter_id)
), ahead AS (
    SELECT meter_id, horizon, date + horizon AS forecast_date, level + offsets[isodow(date + horizon)] AS kwh
    FROM (SELECT *, unnest(range(1, 8))::INTEGER AS horizon FROM fitted)
)
SELECT meter_id, horizon, forecast_date, if(kwh < 1e-9, 0, kwh) AS forecast_kwh FROM ahead
