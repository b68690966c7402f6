-- The rooms that the two-week rota leaves out.
-- uses: two_week_picks
WITH picks AS (FROM two_week_picks)
FROM ({{rooms_left_out}})
