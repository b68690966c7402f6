-- The picks of the two-week rota, with all that is known of their shifts.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 5)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'by_location')
FROM ({{halved_picks}})
