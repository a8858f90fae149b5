SELECT profile, lang, cat_lang, item_id, bib_id, coalesce(isbn, 'none') AS isbn, oclcnum, elvi,
       title, callno, location_name AS loc, create_date AS item_created, lc_copy, pcc, place, vendor
FROM select_candidates
JOIN report_profiles USING (profile)
JOIN pair_results USING (item_id, member_rule)
WHERE CASE keep_rule
    WHEN 'all' THEN true
    WHEN 'member_good_level' THEN guess = 'member' AND elvi IN ('I', 'L', '4', ' ')
    WHEN 'member_or_not_full' THEN guess = 'member' OR elvi <> ' '
    ELSE guess = 'member' END
