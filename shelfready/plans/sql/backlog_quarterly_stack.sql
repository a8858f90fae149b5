WITH dated AS (
    SELECT lang_group, date_trunc('quarter', create_date)::DATE AS quarter_start, item_id
    FROM waiting_items
    JOIN language_groups ON lang = language_code
    WHERE create_date::DATE <= DATE '2024-02-01'
), grid AS (
    SELECT lang_group, unnest(generate_series(
        (SELECT min(quarter_start) FROM dated), DATE '2024-01-01', INTERVAL 3 MONTH
    ))::DATE AS quarter_start
    FROM (SELECT DISTINCT lang_group FROM dated)
), counted AS (
    SELECT lang_group, quarter_start, count(item_id) AS n_added,
           (sum(n_added) OVER (PARTITION BY lang_group ORDER BY quarter_start))::BIGINT AS n_running
    FROM grid
    LEFT JOIN dated USING (lang_group, quarter_start)
    GROUP BY lang_group, quarter_start
)
SELECT *, n_running / sum(n_running) OVER (PARTITION BY quarter_start) AS share FROM counted
