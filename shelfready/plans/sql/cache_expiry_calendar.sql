SELECT checked_on + 30 + CASE isodow(checked_on + 30) WHEN 7 THEN 2 WHEN 1 THEN 1 ELSE 0 END
           AS due_on,
       count(*) AS n_entries,
       count(DISTINCT (id_kind, isbn)) FILTER (isbn NOT IN ('', 'none')) AS n_lookups,
       (sum(count(*)) OVER (ORDER BY due_on))::BIGINT AS n_entries_so_far
FROM lookup_cache
JOIN lookup_pairs USING (item_id, member_rule)
WHERE abs(DATE '2024-02-01' - checked_on) < 30
GROUP BY due_on
