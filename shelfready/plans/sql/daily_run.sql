SELECT profile, count(item_id) AS n_candidates,
       count(*) FILTER (source = 'cache') AS n_cache,
       count(*) FILTER (source = 'lookup') AS n_lookup,
       count(*) FILTER (source = 'no_isbn') AS n_no_isbn,
       count(*) FILTER (source = 'unanswered') AS n_unanswered,
       count(*) FILTER (guess = 'member') AS n_member,
       (SELECT count(*) FROM build_picklists b WHERE b.profile = p.profile) AS n_picklist,
       profile IN (SELECT profile FROM history_append WHERE is_new) AS history_added
FROM report_profiles p
LEFT JOIN enrich_candidates USING (profile)
GROUP BY p.profile
