-- The listings that neither plan picks.
-- uses: clean_rooms, one_week_picks, two_week_picks
SELECT * FROM clean_rooms
ANTI JOIN one_week_picks USING (site_id, room)
ANTI JOIN two_week_picks USING (site_id, room)
