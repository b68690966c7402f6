-- Each mapped building with the zones of its three nearest neighbours.
-- uses: clean_rooms, clean_coordinates, building_distances
WITH buildings AS (
    SELECT site_id, building, first(zone ORDER BY listings DESC, zone) AS zone
    FROM (SELECT site_id, building, zone, count(*) AS listings FROM clean_rooms GROUP BY ALL)
    SEMI JOIN clean_coordinates USING (site_id, building)
    GROUP BY ALL
),
neighbours AS (
    FROM building_distances
    JOIN (SELECT site_id, building AS other, zone AS other_zone FROM buildings) USING (site_id, other)
    QUALIFY row_number() OVER (PARTITION BY site_id, building ORDER BY metres, other) <= 3
)
SELECT
    site_id, building, zone,
    first(other ORDER BY metres, other) AS nearest_building,
    min(metres) AS nearest_m,
    count(*) FILTER (other_zone = zone)::INTEGER AS same_zone_neighbours,
    count(other) = 3 AND same_zone_neighbours = 0 AS misplaced
FROM buildings LEFT JOIN neighbours USING (site_id, building)
GROUP BY site_id, building, zone
