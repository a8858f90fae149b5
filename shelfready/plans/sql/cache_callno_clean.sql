SELECT item_id, member_rule, regexp_replace(c.callno, '[\s\v]\x{2021}[\s\v]', '', 'g') AS callno,
       coalesce(regexp_matches(c.callno, '[\s\v]\x{2021}[\s\v]'), false) AS changed
FROM lookup_cache c
