-- The first two weeks of shifts that repeat at the full check time.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT unnest(['weekly', 'repeat']))
SELECT
    lap AS week_no, site_id, shift_seq, pick_seq, person, day || ' ' || lap AS day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL AND lap <= 2
