WITH asked AS (
    WITH bib_text AS (
        SELECT response_id AS bib_id, identifier AS isbn
        FROM lookup_responses WHERE id_kind = 'isbn'
    )
    SELECT isbn13 FROM ${isbn_audit} WHERE NOT needs_repair
)
SELECT isbn13, count(*) AS n_bibs, min(bib_id) AS first_bib_id
FROM waiting_bibs
JOIN isbn_audit USING (bib_id)
ANTI JOIN asked USING (isbn13)
WHERE needs_repair
GROUP BY isbn13
