SELECT profile,
       CASE WHEN guess = 'member' AND lc_copy = '050 00' THEN 'lc'
            WHEN guess = 'member' AND pcc = '042 pcc' THEN 'pcc'
            WHEN guess = 'member' THEN 'member'
            WHEN guess = 'in oclc but not member' THEN 'weak' ELSE 'none' END AS grade,
       count(*) AS n_rows, count(DISTINCT item_id) AS n_items
FROM enrich_candidates
GROUP BY CUBE (profile, grade)
HAVING count(*) > 0
