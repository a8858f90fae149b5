-- Each pair's result when no cache entry counts as fresh.
SELECT item_id, member_rule, coalesce(p.identifier, 'none') AS asked,
       CASE WHEN p.identifier IS NULL THEN 'no_isbn'
            WHEN outcome IS NULL THEN 'unanswered' ELSE 'lookup' END AS source,
       coalesce(CASE member_rule WHEN 'dvd' THEN guess_dvd WHEN 'recap' THEN guess_recap
                                 ELSE guess_general END, '') AS guess,
       coalesce(lang, '') AS lang, coalesce(cat_lang, '') AS cat_lang,
       coalesce(oclcnum, '') AS oclcnum, coalesce(elvi, '') AS elvi, coalesce(lit, '') AS lit,
       coalesce(callno, '') AS callno, coalesce(pcc, 'no') AS pcc,
       coalesce(lc_copy, 'no') AS lc_copy
FROM lookup_pairs p
LEFT JOIN (SELECT * FROM record_features WHERE outcome IN ('record', 'not_found', 'failed'))
    USING (id_kind, identifier)
LEFT JOIN member_verdicts USING (response_id)
