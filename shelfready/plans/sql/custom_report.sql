WITH report_profiles AS (
    SELECT 'custom' AS profile, ['eng', 'und', 'zxx'] AS languages, true AS exclude_languages,
           list(location_code) AS location_codes, 'token' AS isbn_mode, 'a' AS format_prefix,
           true AS with_vendor, 'general' AS member_rule, 'member_good_level' AS keep_rule
    FROM shelf_location
)
SELECT * FROM ${build_picklists}
