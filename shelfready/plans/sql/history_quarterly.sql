SELECT *,
       closing_items - lag(closing_items) OVER (PARTITION BY profile ORDER BY quarter_start)
           AS change_items,
       closing_items / nullif(sum(closing_items) OVER (PARTITION BY quarter_start), 0) AS share
FROM (
    SELECT profile, date_trunc('quarter', run_date)::DATE AS quarter_start, count(*) AS n_days,
           avg(n_items) AS mean_items, last(n_items ORDER BY run_date) AS closing_items
    FROM daily_points
    GROUP BY ALL
)
