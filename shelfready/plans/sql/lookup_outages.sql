WITH attempts AS (
    SELECT DISTINCT response_id, id_kind, identifier, date_trunc('hour', fetched_at) AS hour_start,
           http_status IS DISTINCT FROM 200 AS failed
    FROM lookup_responses
), bad_hours AS (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS outage
    FROM attempts
    GROUP BY hour_start
    HAVING avg(failed::INT) > 0.5
)
SELECT min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
       count(*) AS n_responses, count(*) FILTER (failed) AS n_failed,
       count(DISTINCT (id_kind, identifier)) FILTER (failed) AS n_keys
FROM attempts
JOIN bad_hours USING (hour_start)
GROUP BY outage
