SELECT grouping(city, house_type, month)::INTEGER AS level, city, house_type, month, count(*) AS readings,
    count(DISTINCT household_id) AS households, count(DISTINCT meter_id) AS meters, sum(units_consumed) AS total_kwh,
    sum(is_spike::INTEGER + is_zero_extended::INTEGER + is_deviation::INTEGER)::BIGINT AS anomalies
FROM (SELECT *, strftime(timestamp, '%Y-%m') AS month FROM {silver_clean})
GROUP BY CUBE (city, house_type, month)
HAVING count(*) > 0
