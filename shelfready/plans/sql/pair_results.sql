WITH fresh AS (SELECT item_id, member_rule FROM cache_freshness WHERE cache_state = 'fresh')
SELECT * FROM rechecked_pairs ANTI JOIN fresh USING (item_id, member_rule)
UNION ALL BY NAME
SELECT item_id, member_rule, 'cache' AS source,
       coalesce(COLUMNS(c.* EXCLUDE (item_id, member_rule, checked_on, isbn)), '') AS "\0"
FROM lookup_cache c SEMI JOIN fresh USING (item_id, member_rule)
