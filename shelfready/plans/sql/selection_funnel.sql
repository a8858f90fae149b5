WITH passed AS (
    SELECT profile, list_position(
        [language_ok, format_ok, shown, isbn_ok, barcoded, ordered, false], false) AS n_tests
    FROM selection_tests
)
SELECT profile,
       count(n_tests) AS n_location,
       count(*) FILTER (n_tests > 1) AS n_language,
       count(*) FILTER (n_tests > 2) AS n_format,
       count(*) FILTER (n_tests > 3) AS n_unsuppressed,
       count(*) FILTER (n_tests > 4) AS n_isbn,
       count(*) FILTER (n_tests > 5) AS n_barcoded,
       count(*) FILTER (n_tests > 6) AS n_ordered,
       (SELECT count(*) FROM select_candidates c WHERE c.profile = p.profile) AS n_candidates
FROM report_profiles p
LEFT JOIN passed USING (profile)
GROUP BY p.profile
