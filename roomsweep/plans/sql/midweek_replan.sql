-- The plan for the shifts from Wednesday on, with the rooms not yet checked.
-- uses: shift_lengths, remaining_rooms, clean_bookings
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0 AND start_ts >= '2026-01-07'
),
listings AS (FROM remaining_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'standard')
SELECT
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL
