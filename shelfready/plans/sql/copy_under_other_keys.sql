WITH listings AS (
    WITH bib_text AS (
        SELECT response_id AS bib_id, unnest([s.value FOR s IN subs IF s.name = '020a']) AS isbn
        FROM response_records
    )
    SELECT bib_id AS response_id, isbn13 FROM ${isbn_audit}
)
SELECT bib_id, isbn13, n_items, oclcnum, callno, response_id
FROM waiting_bibs
JOIN isbn_audit USING (bib_id)
JOIN listings USING (isbn13)
JOIN stream_record_store USING (response_id)
JOIN member_verdicts USING (response_id)
WHERE guess_general = 'member'
  AND bib_id NOT IN (SELECT bib_id FROM waiting_bibs_with_records WHERE guess_general = 'member')
QUALIFY row_number() OVER (PARTITION BY bib_id ORDER BY fetched_at DESC, response_id DESC) = 1
