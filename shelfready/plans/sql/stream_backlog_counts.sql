SELECT language_code, count(*) AS total, min(create_date) AS oldest_created,
       max(last_set) AS last_status_at
FROM waiting_items
JOIN (
    SELECT item_id, max(item_status_date) AS last_set
    FROM item_status s WHERE s.item_status = 22 GROUP BY item_id
) USING (item_id)
GROUP BY language_code
