-- Patterns stand in for an XML parser. They cover what the union catalog sends: no comments or
-- CDATA, and no damage other than a body that is cut off. Each '<' of the markup is replaced by
-- \x01 first, so that entities can be decoded all at once.
WITH marked AS (
    SELECT DISTINCT *, string_split(regexp_replace(
        regexp_replace(body, '^<\?xml[^>]*>', ''), '<(/?)(?:[\w.-]+:)?', chr(1) || '\1', 'g'
    ), '&') AS pieces
    FROM lookup_responses
), decoded AS (
    SELECT *, concat(pieces[1], array_to_string([
        CASE WHEN p LIKE '#x%' THEN chr(try_cast('0' || split_part(p, ';', 1)[2:] AS INT))
             WHEN p LIKE '#%' THEN chr(try_cast(split_part(p, ';', 1)[2:] AS INT))
             ELSE MAP {'amp': '&', 'lt': '<', 'gt': '>', 'quot': '"', 'apos': ''''}
                  [split_part(p, ';', 1)]
        END || substr(p, strpos(p, ';') + 1) FOR p IN pieces[2:]], '')) AS xml
    FROM marked
)
SELECT response_id, id_kind, identifier, http_status, fetched_at,
       regexp_extract(xml, '^\s*\x01(\w+)', 1) AS root,
       regexp_extract(xml, '\x01/(\w+)\s*>\s*$', 1) = root
           OR regexp_full_match(xml, '\s*\x01[^\x01]*/>\s*') AS is_whole,
       regexp_extract(xml, '\x01leader>([^\x01]+)', 1) AS leader,
       [{'tag': regexp_extract_all(e, '^[^>]*\stag=["'']([^"'']*)', 1)[1],
         'value': regexp_extract(e, '>([^\x01]*)', 1)}
        FOR e IN regexp_extract_all(xml, '\x01controlfield[^>]*?(?:/>|>[^\x01]*)')
       ] AS controlfields,
       [{'tag': regexp_extract_all(e, '^[^>]*\stag=["'']([^"'']*)', 1)[1],
         'ind1': regexp_extract_all(e, '^[^>]*\sind1=["'']([^"'']*)', 1)[1],
         'ind2': regexp_extract_all(e, '^[^>]*\sind2=["'']([^"'']*)', 1)[1],
         'subfields': [{'code': regexp_extract_all(s, '^[^>]*\scode=["'']([^"'']*)', 1)[1],
                        'value': regexp_extract(s, '>([^\x01]*)', 1)}
                       FOR s IN regexp_extract_all(e, '\x01subfield[^>]*?(?:/>|>[^\x01]*)')]}
        FOR e IN regexp_extract_all(xml, '(?s)\x01datafield[^>]*?(?:/>|>.*?\x01/datafield)')
       ] AS datafields
FROM decoded
