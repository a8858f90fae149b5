SELECT profile, strftime(last_run, '%m/%d/%Y') AS freshness_date, sizes[1] AS n_items,
       sizes[1] - sizes[2] AS change_items,
       len([day FOR day IN range(last_run + 1, DATE '2024-02-02', INTERVAL 1 DAY)
            IF isodow(day) BETWEEN 2 AND 6])::INT AS runs_behind
FROM (
    SELECT profile, max(run_date) AS last_run, list(n_items ORDER BY run_date DESC) AS sizes
    FROM daily_points
    WHERE run_date <= DATE '2024-02-01'
    GROUP BY profile
)
