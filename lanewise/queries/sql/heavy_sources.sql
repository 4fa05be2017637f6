-- uses: arrivals
SELECT feed, source, count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM arrivals WHERE source IS NOT NULL GROUP BY feed, source QUALIFY 50 * n_rows >= feed_rows
