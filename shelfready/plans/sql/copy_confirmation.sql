WITH sides AS (
    SELECT bib_id, oclcnum, l.all008[1] AS our008, r.f008 AS their008, [
        rtrim(lower([s.value FOR s IN l.subs IF list_contains(names, s.name)][1]), ' /:;,.')
        = rtrim(lower([s.value FOR s IN r.subs IF list_contains(names, s.name)][1]), ' /:;,.')
        FOR names IN [['245a'], ['250a'], ['260b', '264b'], ['300a']]] AS agree
    FROM waiting_bibs_with_records r
    JOIN local_records l USING (bib_id)
)
SELECT bib_id, oclcnum,
       CASE WHEN length(our008) >= 11 THEN our008[8:11] = their008[8:11] END AS date_ok,
       CASE WHEN length(our008) >= 18 THEN our008[16:18] = their008[16:18] END AS place_ok,
       agree[1] AS title_ok, agree[2] AS edition_ok, agree[3] AS publisher_ok,
       agree[4] AS extent_ok,
       title_ok IS TRUE AND NOT list_contains(agree || [date_ok, place_ok], false) AS confirmed
FROM sides
