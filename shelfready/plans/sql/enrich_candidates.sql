SELECT profile, member_rule, item_id, bib_id, coalesce(isbn, 'none') AS isbn, source, guess,
       lang, cat_lang, oclcnum, elvi, lit, callno, pcc, lc_copy
FROM select_candidates
JOIN report_profiles USING (profile)
JOIN pair_results USING (item_id, member_rule)
