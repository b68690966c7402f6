-- What each site covers under six combinations of check time and buffer.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH scenarios (plan, check_minutes, buffer_minutes) AS (
    VALUES (1, 5, 0), (2, 5, 10), (3, 10, 0), (4, 10, 10), (5, 15, 0), (6, 15, 10)
),
turns AS (
    SELECT
        *, shift_seq AS turn_order,
        floor((minutes - buffer_minutes) / check_minutes)::BIGINT AS capacity
    FROM shift_lengths, scenarios
    WHERE capacity > 0
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
rules AS (SELECT 'standard'),
picks AS (FROM ({{played_turns}}) WHERE pick_seq IS NOT NULL),
sites AS (SELECT site_id, count(DISTINCT room) AS names FROM clean_rooms GROUP BY ALL)
SELECT
    site_id, cases.check_minutes, cases.buffer_minutes,
    count(room) AS picked_rooms,
    count(*) FILTER (priority <= 2) AS urgent_picks,
    count(DISTINCT shift_seq) AS working_shifts,
    any_value(names) - count(room) AS rooms_left
FROM (FROM sites, scenarios) AS cases
LEFT JOIN picks USING (site_id, plan)
GROUP BY ALL
