WITH items AS (
    SELECT profile, item_id, count(*) OVER (PARTITION BY profile) AS n
    FROM (SELECT DISTINCT profile, item_id FROM select_candidates)
)
SELECT a.profile AS profile_a, b.profile AS profile_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM items a
JOIN items b ON a.item_id = b.item_id AND a.profile < b.profile
GROUP BY a.profile, b.profile, a.n, b.n
