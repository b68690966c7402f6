-- The logged checks that break a rule.
-- uses: logged_checks, clean_rooms, clean_bookings
SELECT * FROM (
    SELECT
        check_id, site_id, room, checked_at,
        NOT EXISTS (
            FROM clean_rooms AS r WHERE r.site_id = c.site_id AND r.room = c.room
        ) AS unlisted_room,
        row_number() OVER (
            PARTITION BY site_id, room, week_start ORDER BY checked_at, check_id
        ) > 1 AS repeat_in_week,
        EXISTS (
            FROM clean_bookings AS b
            WHERE b.site_id = c.site_id AND b.room = c.room
                AND b.start_ts <= c.checked_at AND b.end_ts > c.checked_at
        ) AS during_class
    FROM logged_checks AS c
)
WHERE unlisted_room OR repeat_in_week OR during_class
