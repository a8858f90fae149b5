SELECT item_id, member_rule, first(isbn ORDER BY bib_id) AS identifier,
       CASE member_rule WHEN 'dvd' THEN 'sn' ELSE 'isbn' END AS id_kind,
       min(create_date) AS create_date
FROM select_candidates
JOIN report_profiles USING (profile)
GROUP BY item_id, member_rule
