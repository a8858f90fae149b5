SELECT id_kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
       count(*) FILTER (outcome = 'record') AS n_record,
       count(*) FILTER (outcome = 'not_found') AS n_not_found,
       count(*) FILTER (outcome = 'invalid') AS n_invalid,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'no_response') AS n_no_response
FROM response_triage
GROUP BY ALL
