-- The metres between every two different buildings of a site, in both directions.
-- uses: clean_coordinates
SELECT
    site_id, a.building, b.building AS other,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) AS metres
FROM clean_coordinates AS a
JOIN clean_coordinates AS b USING (site_id)
WHERE a.building <> b.building
