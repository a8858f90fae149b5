-- Trusting no cache entry gives the picklist that an empty cache would give.
WITH report_profiles AS (SELECT * FROM report_profiles WHERE profile = 'recap'),
     lookup_cache AS (SELECT * FROM lookup_cache WHERE false)
SELECT * EXCLUDE (place, vendor) FROM ${build_picklists}
