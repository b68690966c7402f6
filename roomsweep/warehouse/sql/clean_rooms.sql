-- One typed listing per line that names a room.
-- uses: listing_fields
SELECT
    site_id,
    room_seq,
    room,
    nullif(regexp_extract(room, '^[A-Z]+'), '') AS building,
    coalesce(zone, 'nan') AS zone,
    coalesce(priority, 5) AS priority,
    room_type
FROM listing_fields
WHERE room IS NOT NULL
