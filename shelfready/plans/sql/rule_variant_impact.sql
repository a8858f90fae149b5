WITH variants AS (
    SELECT guess_general = 'member' AS before, unnest([
        {'rule_variant': 'documented_subjects', 'after': usable AND NOT electronic AND (
            literary OR len([t FOR t IN tags IF t SIMILAR TO '600|610|611|65[0-24-9]']) > 0)},
        {'rule_variant': 'allow_electronic', 'after': usable AND (subject OR literary)},
        {'rule_variant': 'any_call_number',
         'after': present AND (subject OR literary) AND NOT electronic},
        {'rule_variant': 'subject_required', 'after': usable AND subject AND NOT electronic}
    ], recursive := true)
    FROM current_records
)
SELECT rule_variant, count(before) AS n_records,
       count(*) FILTER (before) AS n_before, count(*) FILTER (after) AS n_after,
       count(*) FILTER (after AND NOT before) AS n_gained,
       count(*) FILTER (before AND NOT after) AS n_lost
FROM (VALUES ('documented_subjects'), ('allow_electronic'), ('any_call_number'),
             ('subject_required')) AS listed (rule_variant)
LEFT JOIN variants USING (rule_variant)
GROUP BY rule_variant
