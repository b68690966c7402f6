-- The gaps of at least ten minutes between 08:00 and 18:00.
-- uses: main_listings, clean_shifts, busy_blocks
WITH room_dates AS (
    SELECT DISTINCT site_id, room, start_ts::DATE AS date
    FROM main_listings JOIN clean_shifts USING (site_id)
),
blocks AS (
    SELECT site_id, room, block_start::DATE AS date, block_start, block_end FROM busy_blocks
    UNION ALL
    SELECT *, date + INTERVAL 1 DAY, NULL FROM room_dates
),
gaps AS (
    SELECT
        site_id, room,
        greatest(
            lag(block_end) OVER (PARTITION BY site_id, room, date ORDER BY block_start),
            date + INTERVAL 8 HOUR
        ) AS window_start,
        least(block_start, date + INTERVAL 18 HOUR) AS window_end
    FROM blocks JOIN room_dates USING (site_id, room, date)
)
SELECT *, date_diff('minute', window_start, window_end)::INTEGER AS free_minutes
FROM gaps
WHERE free_minutes >= 10
