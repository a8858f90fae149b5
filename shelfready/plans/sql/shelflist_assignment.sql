WITH offered AS (
    SELECT bib_id, place, f.tag,
           [s.value FOR s IN f.subfields IF s.code = 'a' AND s.value <> ''][1] AS a,
           [s.value FOR s IN f.subfields IF s.code = 'b' AND s.value <> ''][1] AS b
    FROM (SELECT bib_id, unnest(datafields) AS f, generate_subscripts(datafields, 1) AS place
          FROM copy_overlay)
), shelves AS (
    SELECT mfhd_id, bib_id, location_id, concat_ws(' ', a, b) AS call_no
    FROM waiting_items JOIN offered USING (bib_id)
    WHERE tag IN ('050', '090') AND regexp_matches(a, '^[A-Z]{1,3}[0-9]')
    QUALIFY row_number() OVER (PARTITION BY mfhd_id ORDER BY bib_id, tag, place) = 1
    UNION ALL
    SELECT mfhd_id, NULL, location_id, normalized_call_no FROM mfhd_master
    WHERE regexp_matches(normalized_call_no, '^[A-Z]{1,3}[0-9]')
), keyed AS (
    SELECT *, regexp_extract(call_no, '^[A-Z]+') AS letters,
           regexp_extract(call_no, '[0-9]+(\.[0-9]+)?')::DECIMAL(38, 18) AS number,
           trim(regexp_replace(call_no, '^[A-Z]+[0-9]+(\.[0-9]+)?', ''), ' ') AS rest,
           if(bib_id IS NULL, mfhd_id, NULL) AS shelved_id
    FROM shelves
)
SELECT mfhd_id, bib_id, location_id, call_no,
       lag(shelved_id IGNORE NULLS) OVER shelf AS prev_mfhd_id,
       lead(shelved_id IGNORE NULLS) OVER shelf AS next_mfhd_id,
       count(*) OVER (PARTITION BY location_id, letters, number, rest) - 1 AS n_clashes
FROM keyed
WINDOW shelf AS (PARTITION BY location_id ORDER BY letters, number, rest, mfhd_id)
QUALIFY bib_id IS NOT NULL
