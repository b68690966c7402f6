-- Every shift with every room name of its site, and whether the room is free throughout.
-- uses: shift_lengths, main_listings, shift_conflicts
SELECT site_id, shift_seq, minutes, room, blocked_absolute IS NOT TRUE AS is_free
FROM shift_lengths
JOIN main_listings USING (site_id)
LEFT JOIN shift_conflicts USING (site_id, shift_seq, room)
WHERE minutes > 0
