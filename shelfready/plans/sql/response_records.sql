-- Each distinct response with its outcome, and its non-empty subfields named like '245a'.
SELECT *,
       [f.value FOR f IN controlfields IF f.tag = '001' AND f.value <> ''][1] AS f001,
       [f.value FOR f IN controlfields IF f.tag = '008' AND f.value <> ''][1] AS f008,
       [f.tag FOR f IN datafields] AS tags,
       flatten([
           [{'tag': f.tag, 'code': s.code, 'name': f.tag || s.code, 'value': s.value}
            FOR s IN f.subfields IF s.value <> '']
           FOR f IN datafields]) AS subs,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'failed'
            WHEN is_whole AND root = 'diagnostics' THEN 'not_found'
            WHEN is_whole AND root IN ('record', 'collection') AND length(leader) >= 18
                 AND f001 IS NOT NULL AND length(f008) >= 34 THEN 'record'
            ELSE 'invalid' END AS outcome
FROM response_documents
