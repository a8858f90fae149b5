-- The exchange format of each row of "to_encode", which the file that uses this one defines.
WITH spelled AS (
    SELECT bib_id, leader,
           coalesce(flatten([f.subfields FOR f IN datafields]), []) AS all_subfields,
           list_concat([f.tag FOR f IN controlfields], [f.tag FOR f IN datafields]) AS tags,
           list_concat([f.ind1 FOR f IN datafields], [f.ind2 FOR f IN datafields],
                       [s.code FOR s IN all_subfields]) AS codes,
           list_concat([f.value FOR f IN controlfields], [s.value FOR s IN all_subfields]) AS texts,
           list_concat(
               [concat(f.value, chr(30)) FOR f IN controlfields],
               [concat(f.ind1, f.ind2,
                       array_to_string([concat(chr(31), s.code, s.value) FOR s IN f.subfields], ''),
                       chr(30)) FOR f IN datafields]) AS fields
    FROM to_encode
), measured AS (
    SELECT *, [strlen(f) FOR f IN fields] AS sizes, 25 + 12 * len(fields) AS base FROM spelled
), judged AS (
    SELECT *, (base + list_sum(sizes) + 1)::BIGINT AS total,
           CASE WHEN NOT regexp_full_match(coalesce(leader, ''), '[ -~]{24}')
                    OR false IN [regexp_full_match(coalesce(t, ''), '[ -~]{3}') FOR t IN tags]
                    OR false IN [regexp_full_match(coalesce(c, ''), '[ -~]') FOR c IN codes]
                    OR regexp_matches(array_to_string(texts, ''), '[\x1D-\x1F]') THEN 'malformed'
                WHEN list_max(sizes) > 9999 OR total > 99999 THEN 'too_long'
                ELSE 'written' END AS outcome
    FROM measured
)
SELECT bib_id, outcome, if(outcome = 'written', total::INT, NULL) AS n_bytes,
       if(outcome = 'written', concat(
           printf('%05d%sa22%05d%s4500', total, leader[6:9], base, leader[18:20]),
           array_to_string([
               printf('%s%04d%05d', tags[n], sizes[n], (list_sum(sizes[:n]) - sizes[n])::BIGINT)
               FOR n IN generate_series(1, len(fields))], ''),
           chr(30), array_to_string(fields, ''), chr(29)), NULL) AS record
FROM judged
