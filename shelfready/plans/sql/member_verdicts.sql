WITH tests AS (
    SELECT response_id,
           usable AND (subject OR literary) AND NOT electronic AS general,
           subject AND lc_subject OR general AS dvd,
           subject AND lc_subject AND NOT present AS recap,
           CASE r.outcome WHEN 'record' THEN 'in oclc but not member'
                          WHEN 'not_found' THEN 'not found in oclc' ELSE '' END AS otherwise
    FROM response_triage r
    LEFT JOIN record_traits USING (response_id)
)
SELECT response_id,
       CASE WHEN general THEN 'member' ELSE otherwise END AS guess_general,
       CASE WHEN dvd THEN 'member' ELSE otherwise END AS guess_dvd,
       CASE WHEN recap THEN 'member' ELSE otherwise END AS guess_recap
FROM tests
