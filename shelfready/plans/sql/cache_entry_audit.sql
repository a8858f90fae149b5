SELECT item_id, member_rule,
       CASE WHEN item_id NOT IN (SELECT item_id FROM mfhd_item) THEN 'item_gone'
            WHEN p.item_id IS NULL THEN 'not_candidate'
            WHEN isbn IS DISTINCT FROM coalesce(identifier, 'none') THEN 'isbn_changed'
            ELSE 'ok' END AS finding,
       CASE WHEN p.item_id IS NOT NULL THEN coalesce(identifier, 'none') END AS current_isbn,
       coalesce(abs(DATE '2024-02-01' - checked_on) < 30, false) AS is_fresh
FROM lookup_cache
LEFT JOIN lookup_pairs p USING (item_id, member_rule)
