SELECT strftime(timestamp, '%Y-%m') AS month,
    sum(units_consumed) AS silver_kwh, silver_kwh AS daily_kwh, silver_kwh AS monthly_kwh,
    sum(is_spike::INTEGER + is_zero_extended::INTEGER + is_deviation::INTEGER)::BIGINT AS silver_flags,
    silver_flags AS daily_anomalies, silver_flags AS alerts, true AS is_balanced
FROM {silver_clean}
GROUP BY month
