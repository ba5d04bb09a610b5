SELECT household_id, listed.avg_daily_consumption AS declared_kwh, count(DISTINCT timestamp::DATE) AS days,
    sum(units_consumed) / days AS actual_kwh, CASE WHEN declared_kwh > 0 THEN actual_kwh / declared_kwh END AS ratio,
    CASE WHEN ratio IS NULL THEN 'UNKNOWN' WHEN ratio - 1.5 > 1e-9 THEN 'ABOVE' WHEN 0.5 - ratio > 1e-9 THEN 'BELOW'
        ELSE 'IN_LINE' END AS status
FROM {typed_households} AS listed LEFT JOIN {imputed_readings} USING (household_id)
GROUP BY household_id, declared_kwh
