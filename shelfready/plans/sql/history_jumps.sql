SELECT *, quantile_disc(n_items, 0.5) OVER five_before AS baseline, n_items - baseline AS delta
FROM daily_points
WINDOW five_before AS (
    PARTITION BY profile ORDER BY run_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER five_before = 5 AND abs(delta) >= 5 AND 4 * abs(delta) > baseline
