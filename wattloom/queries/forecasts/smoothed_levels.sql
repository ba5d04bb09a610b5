-- The level after each daily total for every smoothing factor, and by how much the level before missed it.
WITH RECURSIVE totals AS MATERIALIZED {daily_totals},
levels AS (
    SELECT meter_id, step, date, unnest(range(1, 10)) / 10 AS alpha, total_kwh AS level, NULL::DOUBLE AS miss
    FROM totals
    WHERE step = 1
    UNION ALL
    SELECT totals.meter_id, totals.step, totals.date, alpha, alpha * total_kwh + (1 - alpha) * level, total_kwh - level
    FROM levels JOIN totals ON totals.meter_id = levels.meter_id AND totals.step = levels.step + 1
)
SELECT * FROM levels
