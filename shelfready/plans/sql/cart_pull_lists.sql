WITH listed AS (
    SELECT profile, item_id, min(bib_id) AS bib_id, arg_min(title, bib_id) AS title,
           count(*) OVER (PARTITION BY profile) AS n_listed,
           count(*) OVER (PARTITION BY item_id)::INT AS n_profiles
    FROM build_picklists
    GROUP BY profile, item_id
), assigned AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n_listed, profile) = 1
)
SELECT item_id, profile, n_profiles, location_id,
       (row_number() OVER walk - 1) // 25 + 1 AS cart_no,
       ((row_number() OVER walk - 1) % 25 + 1)::INT AS slot_no,
       bib_id, title,
       (SELECT min(nullif(trim(barcode, ' '), '')) FROM item_barcode c
        WHERE c.item_id = a.item_id AND barcode_status = 1) AS barcode
FROM assigned a
JOIN mfhd_item USING (item_id)
JOIN mfhd_master USING (mfhd_id)
WINDOW walk AS (PARTITION BY profile, location_id ORDER BY mfhd_id, item_id)
