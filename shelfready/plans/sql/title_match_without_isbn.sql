WITH ours AS (
    SELECT bib_id, list_distinct(regexp_extract_all(
        lower([s.value FOR s IN subs IF s.name = '245a'][1]), '[^\s\v[:punct:]]+')) AS words
    FROM waiting_bibs w JOIN local_records USING (bib_id)
    WHERE w.isbn IS NULL
), theirs AS (
    SELECT oclcnum, list_distinct(regexp_extract_all(lower(title), '[^\s\v[:punct:]]+')) AS words
    FROM stream_record_store
)
SELECT bib_id, oclcnum, count(*) / (a.n + b.n - count(*)) AS similarity
FROM (SELECT bib_id, len(words) AS n, unnest(words) AS word FROM ours) a
JOIN (SELECT oclcnum, len(words) AS n, unnest(words) AS word FROM theirs) b USING (word)
WHERE a.n >= 3 AND b.n >= 3
GROUP BY bib_id, oclcnum, a.n, b.n
HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
