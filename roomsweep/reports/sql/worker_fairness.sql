-- Each worker's picks beside a share in proportion to their time.
-- uses: shift_lengths, one_week_picks
WITH picked AS (
    SELECT shift_seq, count(*) AS rooms, count(*) FILTER (priority <= 2) AS urgent
    FROM one_week_picks
    GROUP BY ALL
),
workers AS (
    SELECT
        site_id, person, count(*) AS shifts,
        sum(date_diff('second', start_ts, end_ts)) AS seconds,
        coalesce(sum(rooms), 0)::BIGINT AS picks,
        coalesce(sum(urgent), 0)::BIGINT AS urgent_picks
    FROM shift_lengths LEFT JOIN picked USING (shift_seq)
    WHERE minutes > 0
    GROUP BY ALL
)
SELECT
    site_id, person, shifts, seconds / 60 AS shift_minutes, picks, urgent_picks,
    10 * picks / shift_minutes AS utilisation,
    sum(picks) OVER site * shift_minutes / (sum(seconds) OVER site / 60) AS fair_picks
FROM workers
WINDOW site AS (PARTITION BY site_id)
