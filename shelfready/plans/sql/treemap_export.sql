SELECT lang, lang_group, total, floor(max_age_in_days / 365)::INT AS age,
       s.maxdate::VARCHAR AS maxdate,
       format('{{"value":{},"lang":"{}","group":"{}","age":{},"maxdate":{}}}',
              total, lang, lang_group, coalesce(age::VARCHAR, 'null'),
              coalesce('"' || s.maxdate || '"', 'null')) AS json_text
FROM backlog_summary s
JOIN language_groups USING (lang)
