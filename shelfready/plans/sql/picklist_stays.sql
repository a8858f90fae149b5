-- Consecutive days have the same distance between their number and their rank.
WITH listed AS (
    SELECT profile, item_id, day_no, count(*) AS n_rows,
           day_no - row_number() OVER (PARTITION BY profile, item_id ORDER BY day_no) AS stay
    FROM replayed_candidates WHERE is_kept
    GROUP BY profile, item_id, day_no
), stays AS (
    SELECT profile, item_id, n_rows, min(day_no) AS first_no, count(*) AS n_run_days
    FROM listed GROUP BY profile, item_id, n_rows, stay
)
SELECT profile, item_id, opening.run_date AS listed_on, closing.run_date AS dropped_on,
       n_run_days, n_rows
FROM stays
JOIN replayed_days opening ON opening.day_no = first_no
LEFT JOIN replayed_days closing ON closing.day_no = first_no + n_run_days
