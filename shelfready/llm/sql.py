"""DuckDB SQL reference implementations of selected jobs, used by the tests to verify results."""

QUALITY_VERDICTS = r"""
WITH cut AS (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS w
    FROM placed
    WINDOW next AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE w IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, w) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        coalesce(list_sum([len(regexp_extract_all(word, '[#*$%&|<>]')) FOR word IN words]), 0)
            ::BIGINT AS n_symbols,
        len([1 FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
        len([1 FOR word IN words IF word != lower(word) AND NOT regexp_matches(word, '\p{Ll}')])
            AS n_capital_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM cut LEFT JOIN covered USING (row_id)
), judged AS (
    SELECT
        *,
        (n_words < 50)::BIGINT
            + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
            + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
            + 8 * (100 * n_dup_lines > 50 * n_lines)::BIGINT
            + 16 * (word_chars < 3 * n_words OR word_chars > 12 * n_words)::BIGINT
            + 32 * (100 * n_letter_words < 70 * n_words)::BIGINT
            + 64 * (100 * n_capital_words > 50 * n_words)::BIGINT AS failures
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 != 0 AS base_failed, failures = 0 AS kept, failures, 2 AS policy_version
FROM judged
"""

REPEATED_LINE_REPORT = r"""
WITH cut AS (
    SELECT
        row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT
        *,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM (
        SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM cut
    )
), owners AS (
    SELECT key, max(doc_id) AS owner FROM keyed
    WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id != owner, false) AS dropped FROM keyed LEFT JOIN owners USING (key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
"""

INFILLING_ROUND_TRIP = r"""
WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        length(whole) AS n,
        sha256(concat('1:', doc_id)) AS digest,
        [('0x' || substr(digest, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT
        *,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm'
             ELSE 'psm' END AS form,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        substr(whole, 1, low) AS head,
        substr(whole, low + 1, high - low) AS middle,
        substr(whole, high + 1) AS tail
    FROM drawn
)
SELECT
    doc_id,
    n,
    form,
    if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                     WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                     ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
