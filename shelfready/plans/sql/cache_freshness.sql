SELECT item_id, member_rule, checked_on, abs(DATE '2024-02-01' - checked_on)::INT AS age_days,
       CASE WHEN c.item_id IS NULL THEN 'new' WHEN age_days < 30 THEN 'fresh' ELSE 'stale' END
           AS cache_state,
       CASE WHEN age_days < 30 THEN coalesce(guess, '') END AS guess,
       CASE WHEN age_days < 30 THEN coalesce(oclcnum, '') END AS oclcnum,
       CASE WHEN age_days < 30 THEN coalesce(elvi, '') END AS elvi,
       CASE WHEN age_days < 30 THEN coalesce(callno, '') END AS callno
FROM lookup_pairs
LEFT JOIN lookup_cache c USING (item_id, member_rule)
