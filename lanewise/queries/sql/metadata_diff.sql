-- uses: all_segments, models
WITH steps AS (SELECT version AS newer, lag(version) OVER (ORDER BY version) AS older FROM models
    QUALIFY older IS NOT NULL)
SELECT newer AS version, segment_id, older AS previous_version,
       CASE WHEN o.version IS NULL THEN 'added' WHEN n.version IS NULL THEN 'removed' ELSE 'changed' END AS change,
       nullif(concat_ws(',',
           if(o.city <> n.city, 'city', NULL),
           if(o.end_point <> n.end_point, 'end_point', NULL),
           if(o.end_postmile <> n.end_postmile, 'end_postmile', NULL),
           if(o.representative_point <> n.representative_point, 'representative_point', NULL),
           if(o.representative_postmile <> n.representative_postmile, 'representative_postmile', NULL),
           if(o.start_point <> n.start_point, 'start_point', NULL),
           if(o.start_postmile <> n.start_postmile, 'start_postmile', NULL),
           if(list_sort(map_entries(o.station_ids)) <> list_sort(map_entries(n.station_ids)), 'station_ids', NULL)
       ), '') AS fields
FROM (FROM all_segments JOIN steps ON version = newer) n
FULL JOIN (FROM all_segments JOIN steps ON version = older) o USING (newer, older, segment_id)
WHERE change <> 'changed' OR fields IS NOT NULL
