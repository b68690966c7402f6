-- The rooms without a check, for every week with shifts.
-- uses: clean_shifts, main_listings, logged_checks
SELECT site_id, iso_week, room, priority
FROM (SELECT DISTINCT site_id, week(start_ts)::INTEGER AS iso_week FROM clean_shifts)
JOIN main_listings USING (site_id)
ANTI JOIN (
    SELECT site_id, room, week(checked_at)::INTEGER AS iso_week FROM logged_checks
) USING (site_id, room, iso_week)
