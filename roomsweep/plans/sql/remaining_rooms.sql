-- The listings whose room has no check on the first two days of the week.
-- uses: clean_rooms, logged_checks
SELECT * FROM clean_rooms
ANTI JOIN (
    FROM logged_checks WHERE checked_at >= '2026-01-05' AND checked_at < '2026-01-07'
) USING (site_id, room)
