SELECT first_guess, first_month, count(*) AS n_identifiers, count(*) FILTER (n > 1) AS n_rechecked,
       count(wait) AS n_upgraded, avg(wait) AS mean_days, median(wait) AS median_days
FROM (
    SELECT first(guess_general ORDER BY fetched_at, response_id) AS first_guess,
           date_trunc('month', min(fetched_at))::DATE AS first_month, count(*) AS n,
           min(fetched_at::DATE) FILTER (guess_general = 'member') - min(fetched_at::DATE) AS wait
    FROM judged_responses
    WHERE id_kind = 'isbn' AND guess_general <> ''
    GROUP BY identifier
)
WHERE first_guess <> 'member'
GROUP BY ALL
