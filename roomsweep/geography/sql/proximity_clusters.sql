-- The clusters that chains of walks up to 100 metres hold together.
-- uses: clean_coordinates, building_distances
WITH RECURSIVE links AS MATERIALIZED (FROM building_distances WHERE metres <= 100),
reached (site_id, origin, building) AS (
    SELECT site_id, building, building FROM clean_coordinates
    UNION
    SELECT site_id, origin, other FROM reached JOIN links USING (site_id, building)
)
SELECT
    site_id, building,
    min(origin) AS cluster_name,
    count(DISTINCT origin) AS cluster_size,
    count(DISTINCT other) AS neighbours
FROM reached LEFT JOIN links USING (site_id, building)
GROUP BY ALL
