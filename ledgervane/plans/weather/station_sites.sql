WITH RECURSIVE stations AS {{station_positions}}, links AS (
    SELECT one.station_id AS one_id, other.station_id AS other_id
    FROM stations AS one, stations AS other
    WHERE sin(radians(one.lat - other.lat) / 2) ^ 2
        + cos(radians(one.lat)) * cos(radians(other.lat)) * sin(radians(one.lon - other.lon) / 2) ^ 2
        <= sin(1 / 6371 / 2) ^ 2
), reachable (station_id, member_id) AS (
    SELECT station_id, station_id FROM stations
    UNION SELECT station_id, other_id FROM reachable JOIN links ON one_id = member_id
)
SELECT station_id, min(member_id) AS site_id, count(*) AS site_size FROM reachable GROUP BY ALL
