SELECT language_code,
       (row_number() OVER (
           PARTITION BY language_code ORDER BY count(DISTINCT bib_id) DESC, heading
       ))::INT AS heading_rank,
       heading, count(DISTINCT bib_id) AS n_bibs
FROM (
    SELECT language_code, bib_id, unnest(flatten([
        [rtrim(s.value, ' .') FOR s IN f.subfields IF s.code = 'a']
        FOR f IN datafields IF f.tag = '650' AND f.ind2 = '0'])) AS heading
    FROM waiting_bibs_with_records
)
WHERE language_code <> '' AND heading <> ''
GROUP BY language_code, heading
QUALIFY heading_rank <= 10
