WITH cities AS (
    SELECT city, list(load_kwh ORDER BY load_kwh DESC) AS loads, count(*) AS hours FROM {city_hourly_load} GROUP BY city
), percents AS (
    SELECT *, unnest(range(101))::INTEGER AS percent_of_time FROM cities
)
SELECT city, percent_of_time, loads[greatest((percent_of_time * hours + 99) // 100, 1)] AS load_kwh, hours FROM percents
