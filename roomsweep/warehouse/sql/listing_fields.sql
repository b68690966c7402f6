-- Every room line with what can be read from its text; null where nothing can.
-- uses: missing_markers
SELECT
    site_id,
    room_seq,
    CASE WHEN room_name NOT IN (FROM missing_markers)
        THEN regexp_replace(room_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    END AS room,
    CASE WHEN zone_name NOT IN (FROM missing_markers)
        THEN regexp_replace(zone_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    END AS zone,
    regexp_replace(priority_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS number,
    CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(trunc(try_cast(number AS DOUBLE)) AS INTEGER)
    END AS priority,
    CASE WHEN room_type NOT IN (FROM missing_markers) THEN room_type END AS room_type
FROM room_listings
