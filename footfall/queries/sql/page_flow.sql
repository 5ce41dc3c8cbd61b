-- uses: stg_events, fct_funnel
WITH stops AS (
    SELECT session_id, event_timestamp, regexp_extract(page_location, '^[^?#]*') AS page
    FROM stg_events
    WHERE session_id IS NOT NULL AND page_location IS NOT NULL
), paths AS (
    SELECT session_id, list(page ORDER BY event_timestamp, page) AS pages FROM stops GROUP BY ALL
), steps AS (
    SELECT session_id,
           unnest(list_prepend(NULL, pages)) AS from_page,
           unnest(list_append(pages, NULL)) AS to_page
    FROM paths
)
SELECT source_medium, from_page, to_page,
       count(*) AS moves,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (furthest_step = 0) AS bounced_sessions,
       count(DISTINCT session_id) FILTER (furthest_step = 7) AS purchase_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY source_medium, from_page) AS move_share
FROM steps JOIN fct_funnel USING (session_id)
WHERE from_page IS DISTINCT FROM to_page
GROUP BY source_medium, from_page, to_page
