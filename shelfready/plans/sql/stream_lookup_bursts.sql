WITH flagged AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (
        PARTITION BY id_kind, identifier ORDER BY fetched_at, response_id
    ) >= INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT response_id, id_kind, identifier, fetched_at FROM lookup_responses)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause)
        OVER (PARTITION BY id_kind, identifier ORDER BY fetched_at, response_id) AS burst
    FROM flagged
)
SELECT id_kind, identifier, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) AS n_responses
FROM numbered
GROUP BY id_kind, identifier, burst
HAVING count(*) > 1
