SELECT language_code, lang, count(*) AS n_bibs,
       count(*) / sum(count(*)) OVER (PARTITION BY language_code) AS share,
       coalesce(language_code = lang AND lang <> '', false) AS agrees
FROM waiting_bibs_with_records
GROUP BY language_code, lang
