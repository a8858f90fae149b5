SELECT lang_group, unnest(string_split(codes, ' ')) AS lang
FROM (VALUES
    ('Arabic', 'ara'),
    ('Turkish', 'tur'),
    ('Latin American', 'spa por cat'),
    ('Cyrillic', 'rus ukr bul srp chu chv tat aze bel'),
    ('Roman', 'eng fre ger ita dut rum lat')
) AS listed (lang_group, codes)
