-- The one-week plan with clusters of buildings as zones.
-- uses: shift_lengths, clean_rooms, clean_bookings, proximity_clusters
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (
    SELECT clean_rooms.* REPLACE (coalesce(cluster_name, 'nan') AS zone)
    FROM clean_rooms LEFT JOIN proximity_clusters USING (site_id, building)
),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'standard')
SELECT
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL
