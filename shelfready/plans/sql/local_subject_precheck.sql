SELECT bib_id, n_items,
       coalesce(len([f FOR f IN marc.datafields
                     IF regexp_full_match(f.tag, '600|610|611|65[0-24-9]')]) > 0, false)
           AS has_subject,
       nullif(substr(all008[1], 34, 1), '') AS lit,
       has_subject OR coalesce(lit NOT IN ('0', ' '), false) AS passes
FROM waiting_bibs
JOIN local_records USING (bib_id)
