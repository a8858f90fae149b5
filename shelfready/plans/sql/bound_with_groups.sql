WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.bib_id, b.bib_id AS other
    FROM bib_mfhd a JOIN bib_mfhd b ON a.mfhd_id = b.mfhd_id AND a.bib_id <> b.bib_id
), reached (bib_id, origin) AS (
    SELECT bib_id, bib_id FROM neighbours GROUP BY bib_id HAVING bib_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (bib_id)
), members AS (
    SELECT bib_id, min(origin) AS group_id FROM reached GROUP BY bib_id
)
SELECT * FROM members
JOIN (
    SELECT group_id, count(DISTINCT bib_id) AS n_bibs, count(DISTINCT mfhd_id) AS n_mfhds,
           count(DISTINCT item_id) AS n_items
    FROM members JOIN bib_mfhd USING (bib_id) LEFT JOIN mfhd_item USING (mfhd_id)
    GROUP BY group_id
) USING (group_id)
