-- The rooms that the one-week plan leaves out.
-- uses: one_week_picks
WITH picks AS (FROM one_week_picks)
FROM ({{rooms_left_out}})
