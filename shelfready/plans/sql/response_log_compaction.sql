WITH ranked AS (
    SELECT response_id, outcome, fetched_at, outcome IN ('record', 'not_found') AS is_answer,
           row_number() OVER (PARTITION BY id_kind, identifier
                              ORDER BY fetched_at DESC, response_id DESC) AS of_key,
           row_number() OVER (PARTITION BY id_kind, identifier, is_answer
                              ORDER BY fetched_at DESC, response_id DESC) AS of_answers,
           row_number() OVER (PARTITION BY oclcnum
                              ORDER BY fetched_at DESC, response_id DESC) AS of_number
    FROM response_features
), deliveries AS (
    SELECT response_id, count(*) AS n_deliveries FROM lookup_responses GROUP BY response_id
)
SELECT response_id, n_deliveries, outcome,
       CASE WHEN of_key = 1 THEN 'newest'
            WHEN is_answer AND of_answers = 1 THEN 'last_answer'
            WHEN outcome = 'record' AND of_number = 1 THEN 'last_version'
            WHEN DATE '2024-02-01' - fetched_at::DATE < 30 THEN 'recent'
            ELSE 'superseded' END AS reason,
       if(reason = 'superseded', 'archive', 'live') AS store
FROM ranked
JOIN deliveries USING (response_id)
