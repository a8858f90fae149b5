WITH per_bib AS (
    SELECT profile, with_vendor, item_id, bib_id, count(*) AS n_rows,
           (SELECT count(*) FROM bib_mfhd l JOIN mfhd_item i USING (mfhd_id)
            WHERE l.bib_id = c.bib_id AND i.item_id = c.item_id) AS n_links,
           (SELECT count(vendor_code) FROM order_line o WHERE o.bib_id = c.bib_id) AS n_orders
    FROM select_candidates c
    JOIN report_profiles USING (profile)
    GROUP BY profile, with_vendor, item_id, bib_id
)
SELECT profile, item_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_bibs,
       sum(n_links)::BIGINT AS n_links,
       (SELECT count(*) FROM item_status s
        WHERE s.item_id = p.item_id AND s.item_status = 22) AS n_statuses,
       (SELECT count(*) FROM item_barcode b WHERE b.item_id = p.item_id) AS n_barcodes,
       (sum(n_orders) FILTER (with_vendor))::BIGINT AS n_order_lines
FROM per_bib p
GROUP BY profile, item_id
HAVING sum(n_rows) > 1
