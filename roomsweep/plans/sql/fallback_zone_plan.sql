-- The one-week plan in which only zones with a free room compete.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'fallback')
SELECT
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL
