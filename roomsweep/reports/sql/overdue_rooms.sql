-- The rooms without a check in the two weeks before the report.
-- uses: main_listings, logged_checks
WITH latest AS (
    SELECT site_id, room, max(checked_at) AS last_checked_at
    FROM logged_checks
    WHERE checked_at < '2026-02-02'
    GROUP BY ALL
)
SELECT
    site_id, room, zone, priority, last_checked_at,
    (DATE '2026-02-02' - last_checked_at::DATE)::INTEGER AS days_since,
    row_number() OVER (
        PARTITION BY site_id ORDER BY priority, last_checked_at NULLS FIRST, room
    )::INTEGER AS backlog_rank
FROM main_listings LEFT JOIN latest USING (site_id, room)
WHERE last_checked_at IS NULL OR last_checked_at < '2026-01-19'
