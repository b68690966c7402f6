-- The busiest moment of each site and date.
-- uses: busy_blocks, main_listings
WITH blocks AS (
    SELECT *, block_start::DATE AS busy_date
    FROM busy_blocks SEMI JOIN main_listings USING (site_id, room)
),
moments AS (
    SELECT
        site_id, busy_date, moment,
        count(*) FILTER (block_start <= moment AND moment < block_end) AS in_use,
        count(DISTINCT room) AS rooms_used
    FROM (SELECT DISTINCT site_id, busy_date, block_start AS moment FROM blocks)
    JOIN blocks USING (site_id, busy_date)
    GROUP BY ALL
)
SELECT site_id, busy_date, in_use AS peak_rooms, moment AS peak_at, rooms_used
FROM moments
QUALIFY row_number() OVER (PARTITION BY site_id, busy_date ORDER BY in_use DESC, moment) = 1
