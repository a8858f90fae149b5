WITH ends AS (
    SELECT DISTINCT item_id, false AS is_done, DATE '2024-02-01' AS last_day FROM waiting_items
    UNION ALL
    SELECT item_id, true, min(item_status_date)::DATE
    FROM item_status s
    JOIN mfhd_item USING (item_id)
    JOIN mfhd_master USING (mfhd_id)
    WHERE normalized_call_no <> ''
    GROUP BY item_id
    HAVING bool_and(s.item_status <> 22) AND min(item_status_date)::DATE <= DATE '2024-02-01'
), languages AS (
    SELECT mfhd_id, first(language_code ORDER BY bib_id) AS lang
    FROM bib_mfhd JOIN bib_text USING (bib_id)
    GROUP BY mfhd_id
), counted AS (
    SELECT coalesce(lang_group, 'Other') AS lang_group,
           (last_day - create_date::DATE)::INT AS wait_days,
           count(*) FILTER (is_done) AS n_done, count(*) FILTER (NOT is_done) AS n_open
    FROM ends
    JOIN mfhd_item USING (item_id)
    JOIN languages USING (mfhd_id)
    LEFT JOIN language_groups USING (lang)
    WHERE wait_days >= 0
    GROUP BY ALL
), at_risk AS (
    SELECT lang_group, wait_days,
           sum(n_done + n_open) OVER (PARTITION BY lang_group ORDER BY wait_days DESC)::BIGINT
               AS n_at_risk,
           n_done, n_open
    FROM counted
)
SELECT *, product(1 - n_done / n_at_risk) OVER (PARTITION BY lang_group ORDER BY wait_days)
              AS share_waiting
FROM at_risk
