SELECT ['language', 'group', 'all'][1 + grouping(lang_group) + grouping(lang)] AS tier,
       lang_group, lang, sum(total)::BIGINT AS total, max(max_age_in_days) AS max_age_in_days,
       floor(max(max_age_in_days) / 365)::INT AS age, min(maxdate) AS maxdate
FROM backlog_summary
JOIN language_groups USING (lang)
GROUP BY ROLLUP (lang_group, lang)
HAVING count(*) > 0
