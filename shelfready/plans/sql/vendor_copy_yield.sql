SELECT vendor_code, count(*) AS n_bibs, count(w.isbn) AS n_with_isbn, count(r.bib_id) AS n_found,
       count(*) FILTER (guess_general = 'member') AS n_member, n_member / n_bibs AS member_share
FROM (SELECT DISTINCT vendor_code, bib_id FROM order_line WHERE vendor_code IS NOT NULL)
JOIN waiting_bibs w USING (bib_id)
LEFT JOIN waiting_bibs_with_records r USING (bib_id)
GROUP BY vendor_code
