-- The one-week plan in which all first shifts pick before any second one.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, person ORDER BY shift_seq) AS turn_no
    FROM shift_lengths
    WHERE minutes >= 10
),
turns AS (
    SELECT *, 0 AS plan, [turn_no, shift_seq] AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM counted
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'standard')
SELECT
    turn_no::INTEGER AS turn_no,
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL
