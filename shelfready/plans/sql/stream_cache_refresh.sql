WITH written AS (
    SELECT item_id, member_rule, DATE '2024-02-01' AS checked_on, lang, cat_lang,
           CASE member_rule WHEN 'dvd' THEN guess_dvd WHEN 'recap' THEN guess_recap
                            ELSE guess_general END AS guess,
           identifier AS isbn, elvi, lit, oclcnum, callno, pcc, lc_copy
    FROM lookup_pairs
    SEMI JOIN (SELECT * FROM cache_freshness WHERE cache_state <> 'fresh')
        USING (item_id, member_rule)
    JOIN (
        SELECT * FROM judged_responses
        WHERE outcome IN ('record', 'not_found', 'failed')
        QUALIFY row_number() OVER (
            PARTITION BY id_kind, identifier ORDER BY fetched_at DESC, response_id DESC) = 1
    ) USING (id_kind, identifier)
)
SELECT * FROM written
UNION ALL
SELECT * FROM lookup_cache ANTI JOIN written USING (item_id, member_rule)
