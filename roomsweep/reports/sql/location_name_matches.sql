-- The listed names within one edit of each unlisted one, by comparing all of a site's names.
-- The built-in edit distance counts bytes, so it only narrows the pairs down.
-- uses: unlisted_locations, main_listings
WITH folded AS (
    SELECT
        *,
        translate(room, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (
        SELECT site_id, room, true AS is_listed FROM main_listings WHERE room <> ''
        UNION ALL
        SELECT site_id, room, false FROM unlisted_locations
    )
),
matches AS (
    SELECT site_id, a.room, b.room AS listed_room, (a.name <> b.name)::INTEGER AS edit_distance
    FROM folded AS a JOIN folded AS b USING (site_id)
    WHERE b.is_listed AND NOT a.is_listed AND CASE WHEN levenshtein(a.name, b.name) <= 4 THEN
        list_bool_or([
            left(a.name, i) = left(b.name, i) AND (
                substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
                OR substr(a.name, i + 1) = substr(b.name, i + 2)
            )
            FOR i IN generate_series(0, length(a.name))
        ])
    END
    QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY site_id, a.room)
)
SELECT site_id, room, min(listed_room) AS suggested_room, edit_distance, count(*) AS candidates
FROM matches
GROUP BY ALL
