-- Both plans with each site's own constants.
-- uses: shift_lengths, clean_rooms, clean_bookings
WITH configured AS (
    SELECT
        shift_lengths.*, 0 AS plan, shift_seq AS turn_order,
        minutes - CASE WHEN buffer_minutes >= 0 THEN buffer_minutes ELSE 0 END AS usable,
        CASE WHEN check_minutes >= 1 THEN check_minutes ELSE 10 END AS full_minutes,
        CASE WHEN time_factor > 0 AND time_factor <= 1 AND NOT isnan(time_factor)
            THEN time_factor ELSE 0.5
        END AS factor
    FROM shift_lengths LEFT JOIN site_settings USING (site_id)
),
listings AS (FROM clean_rooms),
timetable AS (FROM clean_bookings),
one_week AS (
    WITH turns AS (
        SELECT *, full_minutes AS room_minutes, floor(usable / room_minutes)::BIGINT AS capacity
        FROM configured
        WHERE capacity > 0
    ),
    rules AS (SELECT 'standard')
    SELECT 'one_week' AS plan_name, * REPLACE (1 AS week_no) FROM ({{halved_picks}})
),
two_week AS (
    WITH turns AS (
        SELECT
            *,
            greatest(1, round_even(full_minutes * factor, 0))::INTEGER AS room_minutes,
            floor(usable / room_minutes)::BIGINT AS capacity
        FROM configured
        WHERE capacity > 0
    ),
    rules AS (SELECT 'by_location')
    SELECT 'two_week' AS plan_name, * FROM ({{halved_picks}})
)
SELECT plan_name, site_id, shift_seq, pick_seq, room, zone, priority, week_no, room_minutes
FROM (FROM one_week UNION ALL FROM two_week)
