WITH written AS (
    SELECT item_id, member_rule, DATE '2024-02-01' AS checked_on, lang, cat_lang, guess,
           asked AS isbn, elvi, lit, oclcnum, callno, pcc, lc_copy
    FROM pair_results
    WHERE source IN ('lookup', 'no_isbn')
)
SELECT * FROM written
UNION ALL
SELECT * FROM lookup_cache ANTI JOIN written USING (item_id, member_rule)
