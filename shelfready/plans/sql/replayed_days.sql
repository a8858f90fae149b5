SELECT day::DATE AS run_date, row_number() OVER (ORDER BY day) AS day_no
FROM generate_series(DATE '2023-08-01', DATE '2024-02-01', INTERVAL 1 DAY) AS calendar (day)
WHERE isodow(day) BETWEEN 2 AND 6
