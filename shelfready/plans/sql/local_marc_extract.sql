SELECT bib_id,
       [s.value FOR s IN subs IF s.name = '902a'][1] AS f902a,
       [s.value FOR s IN subs IF s.name = '904e'][1] AS f904e,
       nullif(array_to_string(all008, ' '), '') AS text008,
       nullif(array_to_string([s.value FOR s IN subs IF s.tag = '904'], ' '), '') AS text904,
       nullif(substr(all008[1], 16, 3), '') AS place
FROM local_records
