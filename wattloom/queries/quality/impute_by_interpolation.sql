WITH readings AS {imputed_readings},
valid AS (SELECT meter_id, epoch(timestamp) AS second, units_consumed AS kwh FROM readings WHERE is_valid),
invalid AS (SELECT *, epoch(timestamp) AS second FROM readings WHERE NOT is_valid)
SELECT r.meter_id, r.timestamp, r.units_consumed AS forward_filled_kwh,
    coalesce(a.kwh + (b.kwh - a.kwh) * (r.second - a.second) / (b.second - a.second), a.kwh, b.kwh) AS estimated_kwh,
    CASE WHEN a.kwh + b.kwh IS NOT NULL THEN 'LINEAR' WHEN a.kwh IS NOT NULL THEN 'PREVIOUS'
        WHEN b.kwh IS NOT NULL THEN 'NEXT' ELSE 'NONE' END AS method,
    (r.second - a.second)::BIGINT AS fill_age_seconds
FROM invalid AS r
ASOF LEFT JOIN valid AS a ON r.meter_id = a.meter_id AND r.second > a.second
ASOF LEFT JOIN valid AS b ON r.meter_id = b.meter_id AND r.second < b.second
