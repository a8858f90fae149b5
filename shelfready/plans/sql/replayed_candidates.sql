-- Every pair goes through the run days one by one, and hands its cache entry to the next.
WITH RECURSIVE days AS (
    FROM replayed_days
), newest AS (
    SELECT day_no, r.* FROM days JOIN judged_responses r ON fetched_at::DATE <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY day_no, id_kind, identifier ORDER BY fetched_at DESC, response_id DESC) = 1
), offers AS MATERIALIZED (
    SELECT item_id, member_rule, day_no, run_date,
           coalesce(create_date::DATE <= run_date, true) AS is_candidate,
           CASE WHEN identifier IS NULL THEN 'no_isbn'
                WHEN outcome IN ('record', 'not_found', 'failed') THEN 'lookup'
                ELSE 'unanswered' END AS source,
           coalesce(CASE member_rule WHEN 'dvd' THEN guess_dvd WHEN 'recap' THEN guess_recap
                                     ELSE guess_general END, '') AS guess,
           coalesce(elvi, '') AS elvi
    FROM (SELECT * FROM lookup_pairs, days)
    LEFT JOIN newest USING (day_no, id_kind, identifier)
), results AS (
    SELECT item_id, member_rule, 0::BIGINT AS day_no, NULL::VARCHAR AS source,
           NULL::DATE AS checked_on, '' AS guess, '' AS elvi
    FROM offers WHERE day_no = 1
    UNION ALL
    SELECT o.item_id, o.member_rule, o.day_no,
           CASE WHEN run_date - checked_on < 30 THEN 'cache' WHEN is_candidate THEN o.source END,
           CASE WHEN run_date - checked_on < 30 THEN checked_on
                WHEN is_candidate AND o.source <> 'unanswered' THEN run_date END,
           if(run_date - checked_on < 30, r.guess, o.guess),
           if(run_date - checked_on < 30, r.elvi, o.elvi)
    FROM results r
    JOIN offers o
        ON o.item_id = r.item_id AND o.member_rule = r.member_rule AND o.day_no = r.day_no + 1
)
SELECT profile, item_id, day_no, source, guess,
       CASE keep_rule
           WHEN 'all' THEN true
           WHEN 'member_good_level' THEN guess = 'member' AND elvi IN ('I', 'L', '4', ' ')
           WHEN 'member_or_not_full' THEN guess = 'member' OR elvi <> ' '
           ELSE guess = 'member' END AS is_kept
FROM select_candidates
JOIN report_profiles USING (profile)
JOIN results USING (item_id, member_rule)
WHERE source IS NOT NULL
