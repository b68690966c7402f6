-- Both plans against a weekly timetable.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH shifts AS (SELECT *, 0 AS plan, shift_seq AS turn_order FROM shift_lengths),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
one_week AS (
    WITH turns AS (SELECT *, floor(minutes / 10)::BIGINT AS capacity FROM shifts WHERE capacity > 0),
    rules AS (SELECT 'weekly')
    SELECT 'one_week' AS plan_name, * FROM ({{halved_picks}})
),
two_week AS (
    WITH turns AS (SELECT *, floor(minutes / 5)::BIGINT AS capacity FROM shifts WHERE capacity > 0),
    rules AS (SELECT unnest(['weekly', 'by_location']))
    SELECT 'two_week' AS plan_name, * REPLACE (day || ' ' || week_no AS day) FROM ({{halved_picks}})
)
SELECT
    plan_name,
    site_id, shift_seq, pick_seq, person, day, shift_start, shift_end,
    room, building, zone, priority, room_type
FROM (FROM one_week UNION ALL FROM two_week)
