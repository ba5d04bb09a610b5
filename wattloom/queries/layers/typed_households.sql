SELECT household_id, nullif(city, '') AS city, nullif(house_type, '') AS house_type,
    CASE WHEN regexp_full_match(avg_daily_consumption, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(avg_daily_consumption AS DOUBLE))
        THEN TRY_CAST(avg_daily_consumption AS DOUBLE) + 0.0 END AS avg_daily_consumption
FROM household_info
