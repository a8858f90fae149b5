-- The features of every response with a record, and the facts that the rules look at.
SELECT *, f001 AS oclcnum, leader[18] AS elvi, leader[7] AS record_type,
       f008[24] AS erec, f008[34] AS lit, f008[36:38] AS lang,
       array_to_string([s.value FOR s IN subs IF s.name = '040b'], ', ') AS cat_lang,
       [s.value FOR s IN subs IF s.name = '050a']
           || [s.value FOR s IN subs IF s.name = '090a'] AS call_numbers,
       regexp_full_match(lower([s.value FOR s IN subs IF s.name = '042a'][-1]), '\s*pcc\s*')
           AS is_pcc,
       list_contains([f.ind1 FOR f IN datafields IF f.tag = '050'], '0')
           AND list_contains([f.ind2 FOR f IN datafields IF f.tag = '050'], '0') AS is_lc,
       ([s.value FOR s IN subs IF s.name = '050a']
           || [s.value FOR s IN subs IF s.name = '050b'])[1] AS first050,
       [v FOR v IN [f.subfields[1].value FOR f IN datafields IF f.tag = '090']
           || [f.subfields[2].value FOR f IN datafields IF f.tag = '090'] IF v <> ''][1]
           AS first090,
       list_has_any(tags, ['050', '090']) AS present,
       list_contains(tags, '050') AND coalesce(regexp_matches(first050, '[0-9]'), true)
           OR list_contains(tags, '090') AND coalesce(regexp_matches(first090, '[0-9]'), true)
           AS usable,
       list_has_any(tags, ['600', '610', '611', '650', '651', '654', '655', '656', '658', '677'])
           AS subject,
       list_contains([f.ind2 FOR f IN datafields IF f.tag LIKE '6%'], '0') AS lc_subject,
       f008[34] NOT IN ('0', ' ') AS literary,
       f008[24] IN ('s', 'o') AS electronic
FROM response_records
WHERE outcome = 'record'
