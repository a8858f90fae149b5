SELECT bib_id, language_code, isbn, count(DISTINCT item_id) AS n_items
FROM waiting_items
GROUP BY ALL
