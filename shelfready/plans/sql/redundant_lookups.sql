SELECT id_kind, date_trunc('month', fetched_at)::DATE AS month_start, count(*) AS n_lookups,
       count(*) FILTER (gap < 30) AS n_redundant, count(*) FILTER (gap = 0) AS n_same_day,
       n_redundant * 2.25::DOUBLE / 3600 AS wasted_hours
FROM (
    SELECT *, fetched_at::DATE - max(fetched_at::DATE) FILTER (http_status = 200) OVER (
        PARTITION BY id_kind, identifier ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM lookup_responses)
)
GROUP BY id_kind, month_start
