SELECT w.bib_id, own.isbn13, n_items, count(DISTINCT twin.bib_id) AS n_twins,
       min(twin.bib_id) AS twin_bib_id,
       first(normalized_call_no ORDER BY twin.bib_id, mfhd_id) AS call_no
FROM waiting_bibs w
JOIN isbn_audit own USING (bib_id)
JOIN isbn_audit twin ON twin.isbn13 = own.isbn13 AND twin.bib_id <> own.bib_id
JOIN bib_mfhd l ON l.bib_id = twin.bib_id
JOIN mfhd_master USING (mfhd_id)
WHERE regexp_matches(normalized_call_no, '[^ ]')
GROUP BY ALL
