WITH RECURSIVE merges AS (
    SELECT old_number, last(f001 ORDER BY fetched_at, response_id) AS successor
    FROM (
        SELECT *, unnest([s.value FOR s IN subs IF s.name = '019a']) AS old_number
        FROM response_records WHERE outcome = 'record'
    )
    WHERE old_number <> f001
    GROUP BY old_number
), paths (old_number, reached, visited) AS (
    SELECT old_number, successor, [old_number] FROM merges
    UNION ALL
    SELECT p.old_number, m.successor, list_append(visited, reached)
    FROM paths p JOIN merges m ON m.old_number = reached
    WHERE NOT list_contains(visited, reached)
)
SELECT old_number, successor, reached AS current_number, len(visited)::INT AS hops,
       (SELECT count(*) FROM lookup_cache WHERE oclcnum = old_number) AS n_cache_entries
FROM merges
LEFT JOIN (SELECT * FROM paths WHERE reached NOT IN (SELECT old_number FROM merges))
    USING (old_number)
