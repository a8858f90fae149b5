SELECT item_id, bib_id, mfhd_id, language_code,
       nullif(regexp_extract(isbn, '^[^\s\v]*'), '') AS isbn,
       title, bib_format, suppress_in_opac, location_id, location_code, location_name, create_date
FROM bib_text
JOIN title_repair USING (bib_id)
JOIN local_marc_extract USING (bib_id)
JOIN bib_mfhd USING (bib_id)
JOIN mfhd_master USING (mfhd_id)
JOIN mfhd_item USING (mfhd_id)
JOIN item_status USING (item_id)
JOIN shelf_location USING (location_id)
WHERE item_status.item_status = 22 AND coalesce(normalized_call_no, '') = '' AND f902a IS NULL
