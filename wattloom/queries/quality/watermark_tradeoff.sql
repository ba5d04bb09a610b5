WITH delays AS MATERIALIZED {arrival_lateness},
losses AS (
    SELECT allowed_hours, count(meter_id) AS refused_readings, count(DISTINCT meter_id) AS meters_affected
    FROM (SELECT unnest([6, 12, 24, 48, 72, 168, 336]) AS allowed_hours)
    LEFT JOIN delays ON lateness_seconds > allowed_hours * 3600
    GROUP BY allowed_hours
)
SELECT allowed_hours, refused_readings,
    refused_readings / (SELECT nullif(count(*), 0) FROM delays) AS refused_share, meters_affected
FROM losses
