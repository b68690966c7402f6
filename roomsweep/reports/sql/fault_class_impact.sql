-- The classes held in each listed room during each of its faults, and the order of the pending repairs.
-- uses: fault_episodes, term_sessions, main_listings
WITH paired AS (
    SELECT
        *,
        start_ts >= opened_at AND start_ts < coalesce(cleared_at, TIMESTAMP '2026-02-02') AS is_hit,
        cleared_at IS NULL AND start_ts >= opened_at AND start_ts >= TIMESTAMP '2026-02-02' AS is_ahead
    FROM fault_episodes
    SEMI JOIN main_listings USING (site_id, room)
    LEFT JOIN term_sessions USING (site_id, room)
),
impact AS (
    SELECT
        site_id, room, episode_no, opened_at, cleared_at,
        count(*) FILTER (is_hit) AS sessions_hit,
        coalesce(sum(date_diff('minute', start_ts, end_ts)) FILTER (is_hit), 0)::BIGINT AS minutes_hit,
        min(start_ts) FILTER (is_ahead) AS next_class_at
    FROM paired
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN cleared_at IS NULL THEN row_number() OVER (
        PARTITION BY site_id, cleared_at IS NULL ORDER BY next_class_at NULLS LAST, opened_at, room
    ) END::INTEGER AS repair_rank
FROM impact
