WITH bounds AS (
    SELECT min(item_id) AS lo, max(item_id) AS hi, (hi - lo) // 4 AS q FROM mfhd_item
)
SELECT CASE WHEN item_id < (SELECT lo + q FROM bounds) THEN 'low'
            WHEN item_id > (SELECT hi - q FROM bounds) THEN 'high'
            ELSE 'middle' END AS id_range, *
FROM select_candidates
