-- Each capture judged by the most specific pattern whose latest entry at the time of the fetch is in force.
WITH visits AS (
    SELECT *, lower(regexp_extract(url, '//([^/?#:]*)', 1)) AS host, regexp_extract(url, '//[^/?#]*([^?#]*)', 1) AS path
    FROM captures
), entries AS (
    SELECT lower(regexp_extract(pattern, '^[^/:]*')) AS host, rtrim(regexp_extract(pattern, '/.*'), '/') AS path,
        action, effective_at
    FROM url_list
    WHERE pattern <> ''
), latest AS (
    SELECT c.page_id, e.host, e.path,
        arg_max(e.action, (e.effective_at, list_position(['remove', 'allow', 'block'], e.action))) AS action
    FROM visits c
    JOIN entries e ON ends_with('.' || c.host, '.' || e.host) AND starts_with(c.path || '/', e.path || '/')
        AND e.effective_at <= c.fetched_at
    GROUP BY ALL
), deciding AS (
    SELECT page_id, host || path AS rule, action
    FROM latest
    WHERE action <> 'remove'
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(host) DESC, length(path) DESC) = 1
)
SELECT page_id, url, fetched_at, coalesce(d.action = 'block', false) AS blocked, d.rule, d.action
FROM visits
LEFT JOIN deciding d USING (page_id)
