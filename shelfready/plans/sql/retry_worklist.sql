WITH attempts AS (
    SELECT *, outcome IN ('record', 'not_found') AS is_answer,
           NOT bool_or(outcome IN ('record', 'not_found')) OVER (
               PARTITION BY id_kind, identifier ORDER BY fetched_at DESC, response_id DESC
           ) AS is_trailing
    FROM response_triage
)
SELECT id_kind, identifier, last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
       count(*) FILTER (is_trailing) AS n_failures,
       min(fetched_at) FILTER (is_trailing) AS failing_since,
       max(fetched_at) FILTER (is_answer) AS last_answered_at
FROM attempts
GROUP BY id_kind, identifier
HAVING n_failures > 0
