SELECT r.id_kind, r.identifier, response_id, r.fetched_at, r.outcome,
       coalesce(oclcnum, '') AS oclcnum, coalesce(elvi, '') AS elvi,
       coalesce(record_type, '') AS record_type, coalesce(erec, '') AS erec,
       coalesce(lit, '') AS lit, coalesce(lang, '') AS lang, coalesce(cat_lang, '') AS cat_lang,
       coalesce(array_to_string(call_numbers, '|'), '') AS callno,
       CASE WHEN is_pcc THEN '042 pcc' ELSE 'no' END AS pcc,
       CASE WHEN is_lc THEN '050 00' ELSE 'no' END AS lc_copy
FROM response_triage r
LEFT JOIN record_traits USING (response_id)
