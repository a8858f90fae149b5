WITH flagged AS (
    SELECT *, [oclcnum, elvi, guess_general] IS DISTINCT FROM lag([oclcnum, elvi, guess_general])
        OVER (PARTITION BY id_kind, identifier ORDER BY fetched_at, response_id) AS is_change
    FROM judged_responses
    WHERE outcome IN ('record', 'not_found')
), numbered AS (
    SELECT *, count(*) FILTER (is_change)
        OVER (PARTITION BY id_kind, identifier ORDER BY fetched_at, response_id) AS version_no
    FROM flagged
)
SELECT id_kind, identifier, version_no, oclcnum, elvi, guess_general AS guess,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id_kind, identifier ORDER BY version_no)
           AS valid_to,
       count(*) AS n_responses
FROM numbered
GROUP BY id_kind, identifier, version_no, oclcnum, elvi, guess_general
