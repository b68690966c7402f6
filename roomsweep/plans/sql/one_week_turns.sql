-- Every turn of the one-week plan, with or without picks.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'standard')
FROM ({{played_turns}})
