SELECT bib_id, r.oclcnum, r.leader, r.f008,
       list_concat([f FOR f IN r.datafields IF coalesce(f.tag, '') NOT LIKE '9%'],
                   [f FOR f IN b.marc.datafields IF f.tag LIKE '9%']) AS datafields
FROM waiting_bibs_with_records r
JOIN copy_confirmation USING (bib_id)
JOIN bib_text b USING (bib_id)
WHERE confirmed AND guess_general = 'member'
