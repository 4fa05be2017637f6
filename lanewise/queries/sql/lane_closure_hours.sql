SELECT road, direction, timezone('America/Los_Angeles', to_timestamp(poll))::DATE AS day, sum(lanes) / 6 AS lane_hours,
       max(lanes) AS max_closed, count(DISTINCT id) AS n_incidents
FROM (SELECT id, poll, r.name AS road, coalesce(r.direction, 'UNKNOWN') AS direction, max(r.lanes_closed) AS lanes
      FROM (SELECT id, publish_time // 600000000 * 600 AS poll, unnest(roads) AS r
            FROM incidents WHERE id IS NOT NULL AND status = 'ACTIVE')
      WHERE r.name IS NOT NULL AND r.lanes_closed > 0 GROUP BY ALL)
GROUP BY ALL
