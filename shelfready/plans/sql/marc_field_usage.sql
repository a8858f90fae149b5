WITH records AS (
    SELECT 'local' AS corpus, bib_id AS id, subs, count(*) OVER () AS n_all
    FROM local_records WHERE marc IS NOT NULL
    UNION ALL
    SELECT 'union', response_id, subs, count(*) OVER () FROM current_records
)
SELECT corpus, s.tag, s.code, count(*) AS n_values, count(DISTINCT id) AS n_records,
       n_records / max(n_all) AS share, max(length(s.value))::INT AS max_chars
FROM (SELECT corpus, id, n_all, unnest(subs) AS s FROM records)
GROUP BY corpus, s.tag, s.code
