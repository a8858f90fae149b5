SELECT *, len([
    day FOR day IN range(last_run + 1, coalesce(next_run, DATE '2024-02-02'), INTERVAL 1 DAY)
    IF isodow(day) BETWEEN 2 AND 6])::INT AS n_missed
FROM (
    SELECT profile, run_date AS last_run,
           lead(run_date) OVER (PARTITION BY profile ORDER BY run_date) AS next_run
    FROM daily_points
    WHERE run_date <= DATE '2024-02-01'
)
WHERE n_missed > 0
