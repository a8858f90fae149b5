-- The bytes are cut into valid UTF-8 sequences and stray single bytes; EFBFBD is U+FFFD.
SELECT bib_id, title, length(title)::INT AS n_chars,
       (coalesce(octet_length(title_brief), 0) - strlen(title))::INT AS bytes_lost
FROM (
    SELECT *, coalesce(decode(unhex(array_to_string([
        piece FOR piece IN regexp_extract_all(hex(title_brief),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
            || '|(?:F0[9AB].|F[123][89AB].|F48.)[89AB].[89AB].|..')
        IF piece <> 'EFBFBD' AND (length(piece) > 2 OR piece < '80')], ''))), '') AS title
    FROM bib_text
)
