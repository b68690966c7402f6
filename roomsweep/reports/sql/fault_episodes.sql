-- Each run of checks that found an issue in a room, with the check that cleared it.
-- uses: logged_checks
WITH answered AS (
    SELECT
        *,
        lead(checked_at) OVER in_order AS next_at,
        row_number() OVER in_order
            - row_number() OVER (PARTITION BY site_id, room, issue_found ORDER BY checked_at, check_id) AS run
    FROM logged_checks JOIN (SELECT DISTINCT check_id, remark FROM room_checks) USING (check_id)
    WHERE issue_found IS NOT NULL
    WINDOW in_order AS (PARTITION BY site_id, room ORDER BY checked_at, check_id)
)
SELECT
    site_id,
    room,
    row_number() OVER (PARTITION BY site_id, room ORDER BY run)::INTEGER AS episode_no,
    min(checked_at) AS opened_at,
    first(remark ORDER BY checked_at, check_id) AS first_remark,
    count(*) AS reports,
    last(next_at ORDER BY checked_at, check_id) AS cleared_at,
    (epoch_us(cleared_at) - epoch_us(opened_at)) / 3.6e9 AS hours_to_clear
FROM answered
WHERE issue_found
GROUP BY site_id, room, run
