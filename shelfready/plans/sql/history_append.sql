WITH counts AS (
    SELECT profile, '20240201' AS run_stamp, count(item_id) AS n_items
    FROM report_profiles
    LEFT JOIN build_picklists USING (profile)
    GROUP BY profile
)
SELECT *, false AS is_new FROM count_history
UNION ALL
SELECT (SELECT coalesce(max(run_seq), 0) FROM count_history) + row_number() OVER (ORDER BY profile),
       *, true
FROM counts ANTI JOIN count_history USING (profile, run_stamp, n_items)
