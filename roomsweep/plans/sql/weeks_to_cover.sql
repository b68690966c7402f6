-- The week in which each room is reached if the shifts repeat.
-- uses: shift_lengths, clean_rooms, clean_bookings, main_listings
WITH turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT unnest(['weekly', 'repeat']))
SELECT site_id, room, main_listings.priority, lap AS week_no, shift_seq
FROM main_listings
LEFT JOIN ({{played_turns}}) USING (site_id, room)
