WITH pairs AS (
    SELECT p.*, abs(DATE '2024-02-01' - checked_on) AS age,
           c.guess IS DISTINCT FROM 'member' AND r.guess = 'member' AS hides_copy
    FROM lookup_pairs p
    JOIN rechecked_pairs r USING (item_id, member_rule)
    LEFT JOIN lookup_cache c USING (item_id, member_rule)
)
SELECT max_age,
       (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE age < max_age) AS n_fresh,
       (SELECT count(DISTINCT (id_kind, identifier)) FROM pairs
        WHERE identifier IS NOT NULL AND coalesce(age >= max_age, true)) AS n_lookups,
       (SELECT count(*) FROM pairs WHERE age < max_age AND hides_copy) AS n_missed
FROM (SELECT unnest([0, 7, 14, 30, 60, 90, 180]) AS max_age)
