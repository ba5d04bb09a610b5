WITH RECURSIVE clipping AS (
    SELECT meter_id, hour_of_week, count(*) AS readings, list(units_consumed) AS kept, 0 AS rounds
    FROM {imputed_readings}
    WHERE is_valid
    GROUP BY meter_id, hour_of_week
    UNION ALL
    SELECT meter_id, hour_of_week, readings,
        [kwh FOR kwh IN kept IF abs(kwh - mean) - 2 * spread <= 1e-9] AS remaining, rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM clipping)
    WHERE len(remaining) < len(kept)
)
SELECT meter_id, hour_of_week, readings, len(kept) AS kept_readings, rounds,
    list_avg(kept) AS mean_kwh, list_stddev_pop(kept) AS stddev_kwh
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY meter_id, hour_of_week)
