-- The epoch second of every valid ISO time in the incidents.
SELECT text,
       epoch(try_strptime(p.wall || ':' || if(p.second = '', '00', p.second), '%Y-%m-%dT%H:%M:%S'))::BIGINT
       - if(p.sign = '-', -1, 1) * coalesce(try_cast(p.hours AS INT) * 3600 + try_cast(p.minutes AS INT) * 60, 0) AS t
FROM (
    SELECT text, regexp_extract(
        text, '\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?\z',
        ['wall', 'second', 'sign', 'hours', 'minutes']) AS p
    FROM (
        SELECT created AS text FROM incidents UNION SELECT updated FROM incidents
        UNION SELECT unnest(string_split(span, '/')) FROM (SELECT unnest(schedule.intervals) AS span FROM incidents)
    )
    WHERE text NOT LIKE '0000%'
)
