SELECT location_id,
       (row_number() OVER (PARTITION BY location_id ORDER BY create_date, item_id))::INT AS pick_no,
       item_id, bib_id, title, create_date, age_days
FROM waiting_pieces
WHERE create_date IS NOT NULL
QUALIFY pick_no <= 25
