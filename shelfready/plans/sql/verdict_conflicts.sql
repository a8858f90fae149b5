SELECT item_id,
       max(guess) FILTER (member_rule NOT IN ('dvd', 'recap')) AS guess_general,
       max(guess) FILTER (member_rule = 'dvd') AS guess_dvd,
       max(guess) FILTER (member_rule = 'recap') AS guess_recap,
       list(DISTINCT profile ORDER BY profile) AS profiles
FROM enrich_candidates
GROUP BY item_id
HAVING bool_or(guess = 'member') AND bool_or(guess = 'in oclc but not member')
