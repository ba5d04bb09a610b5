WITH RECURSIVE signatures AS (
    SELECT DISTINCT meter_id, city, date_trunc('hour', outage_start) AS began, date_trunc('hour', outage_end) AS ended
    FROM {outage_episodes} JOIN {typed_households} USING (household_id)
), links AS (
    SELECT a.meter_id, b.meter_id AS other
    FROM signatures AS a JOIN signatures AS b USING (city, began, ended)
    WHERE a.meter_id <> b.meter_id
    GROUP BY ALL
    HAVING count(*) >= 2
), reachable AS (
    SELECT meter_id, other FROM links
    UNION
    SELECT reachable.meter_id, links.other FROM reachable JOIN links ON reachable.other = links.meter_id
)
SELECT meter_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY meter_id
