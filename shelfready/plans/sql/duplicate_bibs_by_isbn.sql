SELECT isbn13, count(*) AS n_bibs, list(bib_id ORDER BY bib_id) AS bib_ids,
       count(DISTINCT nullif(language_code, '')) AS n_languages,
       count(DISTINCT title_brief) AS n_titles
FROM isbn_audit
JOIN bib_text USING (bib_id)
WHERE isbn13 IS NOT NULL
GROUP BY isbn13
HAVING count(*) > 1
