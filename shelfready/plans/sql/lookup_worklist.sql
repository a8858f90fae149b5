SELECT id_kind, identifier, count(DISTINCT item_id) AS n_items, min(create_date) AS oldest_created,
       regexp_full_match(identifier, '[^A-Za-z:]*[xX]?') AS looks_numeric
FROM lookup_pairs
JOIN cache_freshness USING (item_id, member_rule)
WHERE cache_state <> 'fresh' AND identifier IS NOT NULL
GROUP BY id_kind, identifier
