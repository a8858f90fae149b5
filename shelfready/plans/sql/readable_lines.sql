SELECT run_seq, profile, try_strptime(run_stamp, '%Y%m%d')::DATE AS run_date, n_items
FROM count_history
WHERE regexp_full_match(run_stamp, '[0-9]{8}') AND year(run_date) > 0 AND n_items IS NOT NULL
