WITH numbers AS (
    SELECT bib_id, isbn,
           upper(replace(regexp_extract(isbn, '^[\s\v]*([0-9Xx-]*)', 1), '-', '')) AS number,
           [coalesce(try_cast(c AS INT), 10) FOR c IN string_split(number, '')] AS digits,
           CASE WHEN len(digits) = 10 THEN [9, 7, 8] || digits[:9] ELSE digits[:12] END AS stem,
           (1000 - list_sum([d * (3 - 2 * (i % 2)) FOR d, i IN stem])) % 10 AS check13
    FROM bib_text
)
SELECT bib_id,
       CASE WHEN coalesce(isbn, '') = '' THEN 'missing'
            WHEN number = '0000000000' THEN 'dummy'
            WHEN NOT regexp_full_match(number, '[0-9]{9}[0-9X]|97[89][0-9]{10}') THEN 'malformed'
            WHEN len(digits) = 10 AND list_sum([d * (11 - i) FOR d, i IN digits]) % 11 = 0
                 OR digits[13] = check13 THEN 'valid'
            ELSE 'bad_check' END AS isbn_state,
       CASE WHEN isbn_state = 'valid' THEN array_to_string(stem, '') || check13 END AS isbn13,
       isbn_state = 'valid' AND number <> regexp_extract(isbn, '^[^\s\v]*') AS needs_repair
FROM numbers
