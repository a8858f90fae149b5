SELECT profile, run_date, n_items, min(run_seq) AS run_seq FROM readable_lines GROUP BY ALL
