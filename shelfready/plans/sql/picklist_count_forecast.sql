WITH points AS (SELECT profile, run_date - DATE '2024-03-02' AS x, n_items AS y FROM daily_points)
SELECT profile, count(*) AS n_points,
       (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
           AS slope_per_day,
       greatest(avg(y) - slope_per_day * avg(x), 0) AS forecast_items
FROM points
GROUP BY profile
HAVING count(*) > 1
