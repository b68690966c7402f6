-- The logged checks of each shift that has a worker.
-- uses: clean_shifts, logged_checks, main_listings
WITH staffed AS (FROM clean_shifts WHERE person IS NOT NULL AND end_ts > start_ts),
matched AS (
    SELECT site_id, check_id, room, checked_at, min(shift_seq) AS shift_seq
    FROM logged_checks JOIN staffed USING (site_id, person)
    WHERE checked_at >= start_ts AND checked_at < end_ts
    GROUP BY ALL
)
SELECT
    site_id, shift_seq, person,
    count(check_id) AS checks, count(DISTINCT room) AS rooms, count(DISTINCT zone) AS zones,
    min(epoch_us(checked_at) - epoch_us(start_ts)) / 6e7 AS minutes_to_first_check
FROM staffed
LEFT JOIN matched USING (site_id, shift_seq)
LEFT JOIN main_listings USING (site_id, room)
GROUP BY ALL
