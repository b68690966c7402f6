-- The rooms that are listed more than once.
-- uses: clean_rooms
SELECT
    site_id, room,
    count(*) AS listings,
    count(*) FILTER (priority <= 2) AS urgent_listings,
    min(room_seq) AS first_room_seq,
    count(DISTINCT zone) AS zones,
    count(DISTINCT priority) AS priorities,
    count(DISTINCT [room_type]) AS room_types,
    greatest(zones, priorities, room_types) > 1 AS conflicting
FROM clean_rooms
GROUP BY site_id, room
HAVING listings > 1
