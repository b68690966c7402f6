-- The one-week plan with each pick's place at its site.
-- uses: one_week_plan
SELECT row_number() OVER (PARTITION BY site_id ORDER BY shift_seq, pick_seq) - 1 AS pick_order, *
FROM one_week_plan
