SELECT location_id,
       item_id IN (SELECT item_id FROM item_status s WHERE s.item_status = 22) AS in_process,
       coalesce(normalized_call_no, '') = '' AS no_call_number, no_902,
       count(*) AS n_items, min(create_date) AS oldest_created
FROM mfhd_item
JOIN mfhd_master USING (mfhd_id)
JOIN (
    SELECT mfhd_id, bool_or(f902a IS NULL) AS no_902
    FROM bib_mfhd JOIN local_marc_extract USING (bib_id)
    GROUP BY mfhd_id
) USING (mfhd_id)
GROUP BY 1, 2, 3, 4
