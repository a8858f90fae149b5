WITH compared AS (
    SELECT DISTINCT profile, item_id, e.guess AS old_guess, r.guess AS new_guess,
           e.elvi AS old_elvi, r.elvi AS new_elvi, r.source AS new_source,
           EXISTS (SELECT 1 FROM build_picklists b
                   WHERE b.profile = e.profile AND b.item_id = e.item_id) AS was_kept,
           CASE keep_rule
               WHEN 'all' THEN true
               WHEN 'member_good_level' THEN r.guess = 'member' AND r.elvi IN ('I', 'L', '4', ' ')
               WHEN 'member_or_not_full' THEN r.guess = 'member' OR r.elvi <> ' '
               ELSE r.guess = 'member' END AS now_kept
    FROM enrich_candidates e
    JOIN report_profiles USING (profile, member_rule)
    JOIN rechecked_pairs r USING (item_id, member_rule)
)
SELECT profile, item_id, CASE WHEN now_kept THEN 'added' ELSE 'removed' END AS movement,
       old_guess, new_guess, old_elvi, new_elvi, new_source
FROM compared
WHERE was_kept <> now_kept
