SELECT elvi,
       CASE WHEN usable THEN 'usable' WHEN present THEN 'unusable' ELSE 'absent' END AS call_number,
       NOT subject AND NOT literary AS lacks_subject, electronic, count(*) AS n_keys
FROM current_records
WHERE guess_general = 'in oclc but not member'
GROUP BY ALL
