SELECT profile, run_date, count(source) AS n_candidates,
       count(*) FILTER (source = 'cache') AS n_cache,
       count(*) FILTER (source = 'lookup') AS n_lookup,
       count(*) FILTER (source = 'no_isbn') AS n_no_isbn,
       count(*) FILTER (source = 'unanswered') AS n_unanswered,
       count(*) FILTER (guess = 'member') AS n_member,
       count(*) FILTER (is_kept) AS n_picklist
FROM (FROM report_profiles CROSS JOIN replayed_days)
LEFT JOIN replayed_candidates USING (profile, day_no)
GROUP BY profile, run_date
