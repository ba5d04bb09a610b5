SELECT meter_id, date, avg(total_kwh) OVER recent AS recent_kwh, avg(total_kwh) OVER earlier AS earlier_kwh,
    (1 - recent_kwh / earlier_kwh) * 100 AS drop_pct
FROM {daily_totals}
WINDOW recent AS (PARTITION BY meter_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
    earlier AS (
        PARTITION BY meter_id ORDER BY date RANGE BETWEEN INTERVAL 34 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    )
QUALIFY count(*) OVER recent >= 5 AND count(*) OVER earlier >= 14 AND earlier_kwh / 2 - recent_kwh > 1e-9
