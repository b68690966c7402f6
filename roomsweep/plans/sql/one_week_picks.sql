-- The picks of the one-week plan, with all that is known of their shifts.
-- uses: one_week_turns
SELECT * FROM one_week_turns WHERE pick_seq IS NOT NULL
