SELECT profile, run_date, last(n_items ORDER BY run_seq) AS n_items
FROM readable_lines
GROUP BY ALL
