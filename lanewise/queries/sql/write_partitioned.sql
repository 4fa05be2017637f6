-- uses: arrivals
SELECT feed, make_timestamp(publish_time)::DATE AS publish_date, count(*) AS n_rows,
       count(DISTINCT message_id) AS n_messages,
       min(publish_time) AS first_publish_time, max(publish_time) AS last_publish_time
FROM arrivals GROUP BY ALL
