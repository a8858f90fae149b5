-- Each bib with its non-empty 008 values, and its non-empty subfields named like '245a'.
SELECT *,
       [f.value FOR f IN marc.controlfields IF f.tag = '008' AND f.value <> ''] AS all008,
       flatten([
           [{'tag': f.tag, 'code': s.code, 'name': f.tag || s.code, 'value': s.value}
            FOR s IN f.subfields IF s.value <> '']
           FOR f IN marc.datafields]) AS subs
FROM bib_text
