-- The ledger of checks per room and week.
-- uses: logged_checks
SELECT
    site_id, room, week_start,
    count(*) AS checks,
    min(checked_at) AS first_checked_at,
    first(person ORDER BY checked_at, check_id) AS first_person
FROM logged_checks
GROUP BY ALL
