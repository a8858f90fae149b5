SELECT profile, language_code, item_id, t.bib_id, isbn, title, location_name, create_date,
       CASE WHEN with_vendor THEN place END AS place, vendor_code AS vendor, bib_format
FROM selection_tests t
JOIN item_barcode USING (item_id)
JOIN local_marc_extract USING (bib_id)
LEFT JOIN order_line o
    ON o.bib_id = CASE WHEN with_vendor THEN t.bib_id END AND o.vendor_code IS NOT NULL
WHERE language_ok AND format_ok AND shown AND isbn_ok AND ordered
