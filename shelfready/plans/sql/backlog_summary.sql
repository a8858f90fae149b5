SELECT lang, count(*) AS total, max(f904e) AS max904, min(f904e) AS min904,
       strftime(min(create_date), '%Y%m%d') AS mincre, '20240201' AS today,
       (DATE '2024-02-01' - min(create_date)::DATE)::INT AS max_age_in_days,
       min(create_date)::DATE AS maxdate
FROM waiting_items
JOIN language_groups ON lang = language_code
JOIN local_marc_extract USING (bib_id)
GROUP BY lang
