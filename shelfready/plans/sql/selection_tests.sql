-- Each waiting row beside each profile that lists its location, with the result of every test.
SELECT w.*, p.profile, p.with_vendor,
       coalesce(w.language_code <> ''
                AND list_contains(p.languages, w.language_code) <> p.exclude_languages,
                false) AS language_ok,
       p.format_prefix IS NULL
           OR coalesce(starts_with(w.bib_format, p.format_prefix), false) AS format_ok,
       coalesce(w.suppress_in_opac = 'N', false) AS shown,
       CASE p.isbn_mode WHEN 'any' THEN true
                        WHEN 'raw' THEN coalesce(b.isbn <> '', false)
                        ELSE w.isbn IS NOT NULL END AS isbn_ok,
       EXISTS (SELECT 1 FROM item_barcode c WHERE c.item_id = w.item_id) AS barcoded,
       NOT p.with_vendor OR EXISTS (
           SELECT 1 FROM order_line o WHERE o.bib_id = w.bib_id AND o.vendor_code IS NOT NULL
       ) AS ordered
FROM waiting_items w
JOIN bib_text b USING (bib_id)
JOIN report_profiles p ON list_contains(p.location_codes, w.location_code)
