WITH messages AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY publish_time, message_id) AS place,
           place - row_number() OVER (PARTITION BY id, status, event_type, severity
               ORDER BY publish_time, message_id) AS run
    FROM (SELECT DISTINCT id, publish_time, message_id, status, event_type, severity FROM incidents
          WHERE id IS NOT NULL)
)
SELECT id, (row_number() OVER in_order)::INT AS period, status, event_type, severity, min(publish_time) AS valid_from,
       lead(min(publish_time)) OVER in_order AS valid_to, count(*) AS n_messages
FROM messages GROUP BY id, status, event_type, severity, run WINDOW in_order AS (PARTITION BY id ORDER BY min(place))
