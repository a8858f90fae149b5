SELECT bib_id, isbn, response_id, fetched_at AS member_since, oclcnum, n_items
FROM waiting_bibs
JOIN (
    SELECT * FROM judged_responses
    WHERE id_kind = 'isbn' AND guess_general = 'member'
    QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY fetched_at, response_id) = 1
) ON identifier = isbn
