-- The largest and the mean distance within each zone.
-- uses: clean_rooms, clean_coordinates, building_distances
WITH members AS (SELECT DISTINCT site_id, zone, building FROM clean_rooms),
zones AS (
    SELECT site_id, zone, count(building) AS buildings, count(lat) AS mapped_buildings
    FROM members LEFT JOIN clean_coordinates USING (site_id, building)
    GROUP BY ALL
),
distances AS (
    SELECT site_id, zone, max(metres) AS widest_m, avg(metres) AS mean_m
    FROM building_distances
    JOIN members USING (site_id, building)
    JOIN (SELECT site_id, zone, building AS other FROM members) USING (site_id, zone, other)
    WHERE building < other
    GROUP BY ALL
)
SELECT * FROM zones LEFT JOIN distances USING (site_id, zone)
