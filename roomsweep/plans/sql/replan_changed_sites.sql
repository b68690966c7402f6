-- The rooms whose shift differs once the timetable's changes are applied.
-- uses: shift_lengths, clean_rooms, one_week_picks, merge_booking_changes
WITH raw_bookings AS (FROM merge_booking_changes),
turns AS (
    SELECT *, 0 AS plan, shift_seq AS turn_order, floor(minutes / 10)::BIGINT AS capacity
    FROM shift_lengths
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS ({{booked_rooms}}),
rules AS (SELECT 'standard'),
replanned AS (FROM ({{played_turns}}) WHERE pick_seq IS NOT NULL)
SELECT
    site_id,
    room,
    CASE
        WHEN planned.shift_seq IS NULL THEN 'added'
        WHEN replanned.shift_seq IS NULL THEN 'dropped'
        ELSE 'moved'
    END AS change_kind,
    planned.shift_seq AS old_shift_seq,
    replanned.shift_seq AS new_shift_seq,
    planned.person AS old_person,
    replanned.person AS new_person
FROM one_week_picks AS planned
FULL JOIN replanned USING (site_id, room)
WHERE planned.shift_seq IS DISTINCT FROM replanned.shift_seq
