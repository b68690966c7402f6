-- The urgent rooms that are free during each shift.
-- uses: shift_lengths, shift_room_pairs, main_listings
SELECT
    site_id, shift_seq, person, day, start_ts, end_ts,
    count(room) AS urgent_rooms, count(*) FILTER (is_free) AS free_urgent_rooms
FROM (FROM shift_lengths WHERE minutes >= 10)
LEFT JOIN (
    FROM shift_room_pairs JOIN main_listings USING (site_id, room) WHERE priority <= 2
) USING (site_id, shift_seq)
GROUP BY ALL
