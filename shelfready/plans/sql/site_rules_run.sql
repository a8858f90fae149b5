WITH item_status AS (
    SELECT item_id, 22 AS item_status FROM item_status s WHERE s.item_status IN (22, 23)
), selected AS (
    SELECT c.* REPLACE (if(regexp_full_match(isbn, '[^A-Za-z:]*[xX]?'), isbn, NULL) AS isbn),
           member_rule, keep_rule
    FROM ${select_candidates} c
    JOIN report_profiles USING (profile)
), pairs AS (
    SELECT item_id, member_rule, first(isbn ORDER BY bib_id) AS identifier,
           if(member_rule = 'dvd', 'sn', 'isbn') AS id_kind
    FROM selected
    GROUP BY item_id, member_rule
), settled AS (
    SELECT f.*, present, lc_subject,
           len([t FOR t IN tags IF regexp_full_match(t, '600|610|611|65[0124-9]')]) > 0 AS topical,
           usable AND (topical OR literary) AND NOT electronic AS general
    FROM record_features f
    LEFT JOIN record_traits USING (response_id)
    WHERE f.outcome IN ('record', 'not_found', 'failed')
), fresh AS (
    SELECT * FROM lookup_cache WHERE abs(DATE '2024-02-01' - checked_on) < 30
), results AS (
    SELECT item_id, member_rule, 'cache' AS source, coalesce(guess, '') AS guess,
           coalesce(elvi, '') AS elvi, coalesce(callno, '') AS stored_callno
    FROM fresh
    UNION ALL
    SELECT item_id, member_rule,
           CASE WHEN identifier IS NULL THEN 'no_isbn'
                WHEN outcome IS NULL THEN 'unanswered' ELSE 'lookup' END,
           CASE WHEN CASE member_rule WHEN 'dvd' THEN topical AND lc_subject OR general
                                      WHEN 'recap' THEN topical AND lc_subject AND NOT present
                                      ELSE general END THEN 'member'
                WHEN outcome = 'record' THEN 'in oclc but not member'
                WHEN outcome = 'not_found' THEN 'not found in oclc' ELSE '' END,
           coalesce(elvi, ''), coalesce(callno, '')
    FROM pairs
    ANTI JOIN fresh USING (item_id, member_rule)
    LEFT JOIN settled USING (id_kind, identifier)
), grouped AS (
    SELECT * FROM language_groups
    UNION ALL SELECT 'Greek', unnest(['gre', 'grc'])
    UNION ALL SELECT 'CJK', unnest(['chi', 'jpn', 'kor'])
), totals AS (
    SELECT language_code, lang_group, count(*) AS lang_total
    FROM ${waiting_items} JOIN grouped ON lang = language_code
    GROUP BY ALL
)
SELECT profile, item_id, bib_id, count(*) AS n_rows, coalesce(isbn, 'none') AS isbn, source, guess,
       regexp_replace(stored_callno, '[\s\v]\x{2021}[\s\v]', '', 'g') AS callno,
       CASE keep_rule
           WHEN 'all' THEN true
           WHEN 'member_good_level' THEN guess = 'member' AND elvi IN ('I', 'L', '4', ' ')
           WHEN 'member_or_not_full' THEN guess = 'member' OR elvi <> ' '
           ELSE guess = 'member' END AS on_picklist,
       lang_group, lang_total
FROM selected
JOIN results USING (item_id, member_rule)
LEFT JOIN totals USING (language_code)
GROUP BY ALL
