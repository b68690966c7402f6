-- Each listed room's use over the term, with weekly repeats.
-- uses: term_sessions, main_listings
WITH intervals AS (SELECT * FROM term_sessions),
booked AS (
    SELECT
        site_id, room, count(*) AS sessions, count(DISTINCT start_ts::DATE) AS days_used,
        sum(date_diff('minute', start_ts, end_ts)) AS booked_minutes
    FROM intervals
    GROUP BY ALL
),
busy AS (
    SELECT site_id, room, sum(date_diff('minute', block_start, block_end)) AS busy_minutes
    FROM ({{merged_intervals}})
    GROUP BY ALL
)
SELECT
    site_id, room,
    coalesce(sessions, 0) AS sessions,
    coalesce(days_used, 0) AS days_used,
    coalesce(booked_minutes, 0)::BIGINT AS booked_minutes,
    coalesce(busy_minutes, 0)::BIGINT AS busy_minutes
FROM main_listings
LEFT JOIN booked USING (site_id, room)
LEFT JOIN busy USING (site_id, room)
