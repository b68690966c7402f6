-- The shifts during which each room could be checked.
-- uses: main_listings, shift_room_pairs
SELECT
    site_id, room, priority,
    count(shift_seq) AS site_shifts,
    count(*) FILTER (is_free) AS free_shifts,
    min(shift_seq) FILTER (is_free) AS first_free_shift
FROM main_listings
LEFT JOIN (FROM shift_room_pairs WHERE minutes >= 10) USING (site_id, room)
GROUP BY ALL
