WITH RECURSIVE links AS (
    SELECT f001, identifier FROM response_records WHERE outcome = 'record'
    UNION
    SELECT f001, unnest([regexp_extract(s.value, '^[^\s\v]+') FOR s IN subs
                         IF s.name = '020a' AND regexp_matches(s.value, '^[^\s\v]')])
    FROM response_records WHERE outcome = 'record'
), neighbours AS (
    SELECT DISTINCT a.identifier, b.identifier AS other FROM links a JOIN links b USING (f001)
), reached (identifier, origin) AS (
    SELECT identifier, identifier FROM neighbours GROUP BY identifier HAVING identifier = min(other)
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (identifier)
), members AS (
    SELECT identifier, min(origin) AS cluster_id FROM reached GROUP BY identifier
)
SELECT * FROM members
JOIN (
    SELECT cluster_id, count(DISTINCT identifier) AS n_identifiers,
           count(DISTINCT f001) AS n_records
    FROM members JOIN links USING (identifier)
    GROUP BY cluster_id
) USING (cluster_id)
