SELECT oclcnum, response_id, fetched_at, min(fetched_at) OVER (PARTITION BY oclcnum) AS first_seen,
       elvi, coalesce(array_to_string(call_numbers, '|'), '') AS callno,
       [s.value FOR s IN subs IF s.name = '245a'][1] AS title
FROM record_traits
QUALIFY row_number() OVER (PARTITION BY oclcnum ORDER BY fetched_at DESC, response_id DESC) = 1
