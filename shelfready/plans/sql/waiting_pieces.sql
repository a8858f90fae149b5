SELECT item_id, location_id, location_name, create_date,
       (DATE '2024-02-01' - create_date::DATE)::INT AS age_days,
       min(bib_id) AS bib_id, first(title ORDER BY bib_id) AS title
FROM waiting_items
GROUP BY ALL
