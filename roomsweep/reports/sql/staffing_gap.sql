-- The one-hour shifts that each site lacks.
-- uses: main_listings, one_week_picks, shift_outcomes
WITH zones AS (
    SELECT
        site_id, m.zone,
        count(*) FILTER (pick_seq IS NULL) AS names,
        count(*) FILTER (pick_seq IS NULL AND m.priority <= 2) AS urgent
    FROM main_listings AS m LEFT JOIN one_week_picks USING (site_id, room)
    GROUP BY ALL
),
unused AS (SELECT site_id, sum(capacity - picks) AS spare FROM shift_outcomes GROUP BY ALL)
SELECT
    site_id,
    sum(names)::BIGINT AS open_rooms,
    sum(urgent)::BIGINT AS urgent_open_rooms,
    coalesce(any_value(spare), 0)::BIGINT AS spare_capacity,
    sum(ceil(names / 6))::BIGINT AS extra_shifts,
    sum(ceil(urgent / 6))::BIGINT AS urgent_extra_shifts
FROM zones LEFT JOIN unused USING (site_id)
GROUP BY ALL
