SELECT profile, count(*) AS n_points, min(run_date) AS first_date, max(run_date) AS last_date,
       min(n_items) AS min_items, max(n_items) AS max_items,
       last(run_date ORDER BY run_seq) AS latest_date,
       last(n_items ORDER BY run_seq) AS latest_items
FROM readable_lines
GROUP BY profile
