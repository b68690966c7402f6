-- Each zone's rooms in the orders of both plans.
-- uses: clean_rooms
SELECT
    site_id, zone, room, room_seq, building, priority,
    row_number() OVER (queue ORDER BY priority, room_seq)::INTEGER AS one_week_rank,
    row_number() OVER (queue ORDER BY priority, building NULLS LAST, room)::INTEGER AS two_week_rank
FROM (
    FROM clean_rooms
    QUALIFY row_number() OVER (PARTITION BY site_id, zone, room ORDER BY priority, room_seq) = 1
)
WINDOW queue AS (PARTITION BY site_id, zone)
