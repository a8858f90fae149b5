SELECT item_id, bib_id, w.language_code, w.location_id,
       CASE WHEN w.suppress_in_opac IS DISTINCT FROM 'N' THEN 'suppressed'
            WHEN item_id NOT IN (SELECT item_id FROM item_barcode) THEN 'no_barcode'
            WHEN count(t.profile) = 0 THEN 'location'
            WHEN NOT bool_or(format_ok) THEN 'format'
            WHEN NOT bool_or(format_ok AND language_ok) THEN 'language'
            WHEN NOT bool_or(format_ok AND language_ok AND isbn_ok) THEN 'isbn'
            ELSE 'no_order' END AS reason
FROM waiting_items w
ANTI JOIN select_candidates USING (item_id, bib_id)
LEFT JOIN selection_tests t USING (item_id, bib_id)
GROUP BY item_id, bib_id, w.language_code, w.location_id, w.suppress_in_opac
