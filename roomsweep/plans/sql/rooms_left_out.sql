-- The report of the listings whose room is not in picks.
-- uses: clean_rooms
SELECT
    site_id,
    row_number() OVER (
        PARTITION BY site_id
        ORDER BY priority, building NULLS LAST, room, zone, room_type NULLS LAST
    ) AS line_no,
    room, building, zone, priority, room_type
FROM (SELECT DISTINCT * EXCLUDE (room_seq) FROM clean_rooms)
ANTI JOIN picks USING (site_id, room)
