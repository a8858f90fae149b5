SELECT *,
       coalesce((run_date - min(run_date) OVER series)
                / nullif(max(run_date) OVER series - min(run_date) OVER series, 0), 0) AS x,
       coalesce((n_items - min(n_items) OVER series)
                / nullif(max(n_items) OVER series - min(n_items) OVER series, 0), 0) AS y,
       run_seq = max(run_seq) OVER series AS is_latest
FROM readable_lines
WINDOW series AS (PARTITION BY profile)
