-- The unbroken stretches of intervals: each begins at a start that no earlier interval reaches.
WITH starts AS (
    SELECT DISTINCT site_id, room, start_ts AS block_start
    FROM intervals AS this
    WHERE NOT EXISTS (
        FROM intervals AS other
        WHERE other.site_id = this.site_id AND other.room = this.room
            AND other.start_ts::DATE = this.start_ts::DATE
            AND other.start_ts < this.start_ts AND other.end_ts >= this.start_ts
    )
)
SELECT i.site_id, i.room, block_start, max(end_ts) AS block_end, count(*) AS bookings
FROM intervals AS i
ASOF JOIN starts AS s ON s.site_id = i.site_id AND s.room = i.room AND i.start_ts >= block_start
GROUP BY ALL
