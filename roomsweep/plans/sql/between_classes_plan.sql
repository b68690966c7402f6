-- The plan in which every check has a slot of ten minutes.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH slots AS (
    SELECT *, unnest(generate_series(1, floor(minutes / 10)::BIGINT)) AS slot_no FROM shift_lengths
),
turns AS (
    SELECT
        * REPLACE (
            slots.start_ts + to_minutes(10 * slot_no - 10) AS start_ts,
            slots.start_ts + to_minutes(10 * slot_no) AS end_ts
        ),
        0 AS plan, [shift_seq, slot_no] AS turn_order, 1 AS capacity
    FROM slots
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'slots')
SELECT
    site_id, shift_seq, slot_no::INTEGER AS slot_no, start_ts AS check_start,
    person, room, zone, priority
FROM ({{played_turns}})
WHERE pick_seq IS NOT NULL
