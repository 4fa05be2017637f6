WITH RECURSIVE named AS (
    SELECT DISTINCT url AS one, unnest(grouped_events) AS other FROM incidents WHERE url IS NOT NULL
), reached AS (
    SELECT url, url AS member FROM incidents WHERE url IS NOT NULL
    UNION SELECT url, other FROM reached JOIN (SELECT one, other FROM named UNION SELECT other, one FROM named)
        ON one = member
)
SELECT url, min(member) AS group_url, count(*) AS group_size FROM reached WHERE member IN (SELECT url FROM incidents)
GROUP BY url
