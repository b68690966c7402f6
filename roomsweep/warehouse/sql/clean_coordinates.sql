-- One valid position per building.
-- uses: missing_markers
WITH lines AS (
    SELECT
        site_id,
        coord_seq,
        regexp_replace(building, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS building,
        regexp_replace(lat_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS lat_text,
        regexp_replace(lon_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS lon_text
    FROM building_coords
    WHERE building_coords.building NOT IN (FROM missing_markers)
)
SELECT
    site_id, building, coord_seq,
    try_cast(lat_text AS DOUBLE) AS lat,
    try_cast(lon_text AS DOUBLE) AS lon
FROM lines
WHERE building <> '' AND abs(lat) <= 90 AND abs(lon) <= 180
    AND regexp_full_match(lat_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(lon_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
QUALIFY row_number() OVER (PARTITION BY site_id, building ORDER BY coord_seq) = 1
