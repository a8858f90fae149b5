SELECT 'link_without_bib' AS check_name, count(*) AS n_checked,
       count(*) - count(*) FILTER (bib_id IN (SELECT bib_id FROM bib_text)) AS n_bad
FROM bib_mfhd
UNION ALL
SELECT 'link_without_mfhd', count(*),
       count(*) - count(*) FILTER (mfhd_id IN (SELECT mfhd_id FROM mfhd_master))
FROM bib_mfhd
UNION ALL
SELECT 'bib_without_link', count(*),
       count(*) - count(*) FILTER (bib_id IN (SELECT bib_id FROM bib_mfhd))
FROM bib_text
UNION ALL
SELECT 'mfhd_without_location', count(*),
       count(*) - count(*) FILTER (location_id IN (SELECT location_id FROM shelf_location))
FROM mfhd_master
UNION ALL
SELECT 'item_without_mfhd', count(*),
       count(*) - count(*) FILTER (mfhd_id IN (SELECT mfhd_id FROM mfhd_master))
FROM mfhd_item
UNION ALL
SELECT 'item_without_status', count(*),
       count(*) - count(*) FILTER (item_id IN (SELECT item_id FROM item_status))
FROM mfhd_item
UNION ALL
SELECT 'item_without_barcode', count(*),
       count(*) - count(*) FILTER (item_id IN (SELECT item_id FROM item_barcode))
FROM mfhd_item
UNION ALL
SELECT 'status_without_item', count(*),
       count(*) - count(*) FILTER (item_id IN (SELECT item_id FROM mfhd_item))
FROM item_status
UNION ALL
SELECT 'barcode_without_item', count(*),
       count(*) - count(*) FILTER (item_id IN (SELECT item_id FROM mfhd_item))
FROM item_barcode
UNION ALL
SELECT 'order_without_bib', count(*),
       count(*) - count(*) FILTER (bib_id IN (SELECT bib_id FROM bib_text))
FROM order_line
UNION ALL
SELECT 'repeated_link', count(*), count(*) - count(DISTINCT (bib_id, mfhd_id))
FROM bib_mfhd
