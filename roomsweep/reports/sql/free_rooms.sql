-- The free rooms of the leading zone for every shift.
-- uses: clean_rooms, shift_room_pairs
WITH best_zones AS (
    SELECT site_id, first(zone ORDER BY score DESC, zone) AS zone
    FROM (SELECT site_id, zone, count(*) FILTER (priority <= 2) AS score FROM clean_rooms GROUP BY ALL)
    GROUP BY ALL
)
SELECT site_id, shift_seq, room, zone, min(priority) AS priority
FROM clean_rooms
JOIN best_zones USING (site_id, zone)
JOIN shift_room_pairs USING (site_id, room)
WHERE is_free
GROUP BY ALL
