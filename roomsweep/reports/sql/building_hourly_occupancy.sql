-- How full each building is in each clock hour.
-- uses: busy_blocks, main_listings
WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', block_start), block_end, INTERVAL 1 HOUR)) AS hour_start
    FROM busy_blocks
),
rooms AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, building) AS names
    FROM main_listings
    WHERE building IS NOT NULL
)
SELECT
    site_id, building, hour_start,
    count(DISTINCT room) AS busy_rooms,
    sum(date_diff(
        'minute', greatest(block_start, hour_start), least(block_end, hour_start + INTERVAL 1 HOUR)
    ))::BIGINT AS busy_minutes,
    any_value(names) AS listed_rooms,
    busy_minutes / (60 * listed_rooms) AS occupancy
FROM hours JOIN rooms USING (site_id, room)
GROUP BY site_id, building, hour_start
