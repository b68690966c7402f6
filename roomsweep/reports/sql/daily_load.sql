-- Each worker's picks per weekday in the rota.
-- uses: two_week_picks
SELECT
    site_id, person, day,
    count(*) AS picks,
    count(DISTINCT shift_seq) AS shifts,
    count(DISTINCT zone) AS zones,
    count(*) FILTER (week_no = 1) AS week1_picks,
    count(*) FILTER (week_no = 2) AS week2_picks
FROM two_week_picks
GROUP BY ALL
