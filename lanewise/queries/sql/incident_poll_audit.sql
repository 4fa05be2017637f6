WITH RECURSIVE bodies AS (
    SELECT district, (floor(epoch(polled_at) / 600) * 600)::BIGINT AS poll_time, page_offset,
           -- DuckDB reads these bare words as numbers, but they are not JSON.
           CASE WHEN NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Inf')
               THEN try_cast(if(starts_with(body, chr(65279)), body[2:], body) AS JSON) END AS page
    FROM incident_pages
    QUALIFY row_number() OVER (PARTITION BY district, poll_time, page_offset ORDER BY polled_at DESC, page_id DESC) = 1
), pages AS (
    SELECT district, poll_time, page_offset,
           CASE WHEN json_type(page, '$.events') = 'ARRAY' THEN json_array_length(page, '$.events') END AS n_events
    FROM bodies
), asked AS (
    SELECT district, poll_time, 0::BIGINT AS page_offset
    FROM (SELECT DISTINCT district FROM pages), (SELECT DISTINCT poll_time FROM pages)
    UNION ALL
    SELECT district, poll_time, page_offset + 20 FROM asked NATURAL JOIN pages WHERE n_events = 20
), outcomes AS (
    SELECT district, poll_time, page_offset, n_events, asked.page_offset IS NOT NULL AS reached,
           CASE WHEN pages.page_offset IS NULL THEN 'missing_page' WHEN n_events IS NULL THEN 'bad_page'
               ELSE 'complete' END AS outcome
    FROM asked FULL JOIN pages USING (district, poll_time, page_offset)
)
SELECT district, poll_time, arg_max(outcome, page_offset) FILTER (reached) AS status,
       max(page_offset) FILTER (reached) AS last_offset,
       coalesce(sum(n_events) FILTER (reached), 0)::BIGINT AS n_events, count(*) FILTER (NOT reached) AS n_unreached
FROM outcomes GROUP BY ALL
