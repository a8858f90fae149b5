SELECT location_id, location_name, count(*) AS n_items,
       count(*) FILTER (age_days < 90) AS n_under_90d,
       count(*) FILTER (age_days >= 90 AND age_days < 365) AS n_under_1y,
       count(*) FILTER (age_days >= 365 AND age_days < 1825) AS n_under_5y,
       count(*) FILTER (age_days >= 1825) AS n_older,
       count(*) FILTER (age_days IS NULL) AS n_undated,
       avg(age_days) AS mean_age_days
FROM waiting_pieces
GROUP BY ALL
