"""Tests for parsing MARCXML response bodies. All malformed XML here is synthetic."""

import random
import time
from xml.etree import ElementTree

import pytest

from shelfready.operators.responses import parsed, triaged
from shelfready.sources.tables import create_small_table
from tests.support import (
    to_marcxml,
    bag,
    field,
    fixed_field,
    member_record,
    plain,
    record,
)

RECORD = member_record(field("245", "10", a=" Título 書 ", b=" ", c=""), number="007")
XML = to_marcxml(RECORD)

EQUIVALENT_XML_VARIANTS = {
    "plain": XML,
    "declared": f'<?xml version="1.0" encoding="UTF-8"?>\n{XML}\n',
    "other declaration": f"\ufeff<?xml version='1.0' standalone='yes' ?>{XML}",
    "usual prefix": XML.replace("<", "<marc:").replace("<marc:/", "</marc:"),
    "other prefix": XML.replace("<", "<m:").replace("<m:/", "</m:"),
    "wrapped": f'<collection xmlns="urn:example">{XML}</collection>',
    "indented": XML.replace("<datafield", "\n\t<datafield").replace(
        "<subfield", " <subfield"
    ),
    "single quotes": XML.replace('"', "'"),
    "attributes reordered": XML.replace('tag="245" ind1="1"', 'ind1="1" tag="245"'),
    "character references": XML.replace("í", "&#237;").replace("書", "&#x66F8;"),
    "comments": f"<!-- a -->{XML.replace('Tít', 'T<!-- </record> -->ít')}<?done?> <!-- z -->",
    "cdata": XML.replace("> <", "><![CDATA[ ]]><"),
    "doctype": f"<!DOCTYPE record>{XML}",
    "declared entity": '<!DOCTYPE record [<!ENTITY t "Título">]>'
    + XML.replace("Título", "&t;"),
    "entities of all kinds": """<?xml version="1.0"?><!-- a --><!DOCTYPE record SYSTEM "a.dtd" [
        <!-- <!ENTITY t "no"> ]> --> <!ELEMENT record ANY> <!ENTITY e SYSTEM "unused">
        <!ENTITY t 'T&i;tulo'> <!ENTITY t "second"> <!ENTITY i "&#60;i>&#237;</i>">
        <!ENTITY tag "245"> <!ENTITY amp "&#38;#38;">]>"""
    + XML.replace("Título", "&t;").replace('"245"', '"&tag;"'),
    "nested elements": XML.replace("Título", "T<i>í<b a='>'>t</b></i><br/>ulo"),
    "subfields inside a subfield": XML.replace(
        "Título",
        'T<subfield code="b">í<subfield>t</subfield><subfield/>u</subfield><i>l</i>o',
    ),
    "a leader inside a control field": XML.replace(">007<", ">0<leader>0</leader>7<"),
    "named like the envelope": XML.replace(
        "<leader>", "<whole-body>x</whole-body><leader>"
    ),
    "split over two records": "<collection>"
    + XML.replace(
        '<datafield tag="650"',
        '</record><record><leader>x</leader><datafield tag="650"',
    )
    + "</collection>",
}

OUTCOMES = [
    (None, XML, "no_response"),
    (404, "<diagnostics/>", "failed"),
    (200, "<diagnostics/>", "not_found"),
    (
        200,
        '<d:diagnostics xmlns:d="urn:example"><d:x>none</d:x></d:diagnostics>',
        "not_found",
    ),
    (200, to_marcxml(record(field("500", a="<diagnostics>"))), "record"),
    (200, XML.replace(fixed_field(), fixed_field()[:34]), "record"),
    (200, XML.replace(fixed_field(), fixed_field()[:33]), "invalid"),
    (200, XML.replace(RECORD["leader"], RECORD["leader"][:17]), "invalid"),
    (200, to_marcxml(record(number="")), "invalid"),
    (200, None, "invalid"),
    (200, "", "invalid"),
    (200, "<diagnostics><x>", "invalid"),
    (200, "<collection/>", "invalid"),
    (200, f"<html>{XML}</html>", "invalid"),
    (200, XML[:-1], "invalid"),
    (200, XML + "junk", "invalid"),
    (200, XML + XML, "invalid"),
    (200, XML + "<html/>", "invalid"),
    (200, XML + "</whole-body><whole-body></record>", "invalid"),
    (200, f"<!DOCTYPE record [<!ELEMENT ((( >]>{XML}", "invalid"),
    (200, XML.replace("Orchards", "A & B"), "invalid"),
    (200, XML.replace("Orchards", "\x01"), "invalid"),
    (200, f' <?xml version="1.0"?>{XML}', "invalid"),
    (200, f'<?xml foo="1"?>{XML}', "invalid"),
    (200, f'<?xml encoding="UTF-8" version="1.0"?>{XML}', "invalid"),
    (200, "<?xml" + ' a="1"' * 3000 + f"?>{XML}", "invalid"),
    (200, XML.replace("Orchards", "<!DOCTYPE a>"), "invalid"),
    (200, f"<!DOCTYPE a><!DOCTYPE a>{XML}", "invalid"),
    (200, f"{XML}<!DOCTYPE a>", "invalid"),
    (200, f"<![CDATA[]]>{XML}", "invalid"),
    (200, f"{XML}<![CDATA[]]>", "invalid"),
    (200, XML.replace("Orchards", "\uffff"), "invalid"),
    (200, f"<!-- \ufffe -->{XML}", "invalid"),
    (200, XML.replace("Orchards", "<i>a</b>"), "invalid"),
    (200, XML.replace("Orchards", "&a;"), "invalid"),
    (
        200,
        '<!DOCTYPE r [<!ENTITY a "&a;">]>' + XML.replace("Orchards", "&a;"),
        "invalid",
    ),
    (
        200,
        '<!DOCTYPE r [<!ENTITY a SYSTEM "a.txt">]>' + XML.replace("Orchards", "&a;"),
        "invalid",
    ),
]


def responses(spark, rows):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    return create_small_table(
        spark, "n int, http_status int, body string", indexed_rows
    )


def parse_bodies(spark, bodies):
    rows = (
        parsed(responses(spark, [(200, body) for body in bodies]))
        .orderBy("n")
        .collect()
    )
    return [plain(row.marc) for row in rows]


def test_equivalent_xml_variants_parse_to_same_record(spark):
    results = dict(
        zip(
            EQUIVALENT_XML_VARIANTS,
            parse_bodies(spark, EQUIVALENT_XML_VARIANTS.values()),
        )
    )
    assert results == dict.fromkeys(EQUIVALENT_XML_VARIANTS, plain(RECORD))


@pytest.mark.parametrize("read", [parsed, triaged])
def test_classifies_response_outcomes(spark, read):
    rows = (
        read(responses(spark, [case[:2] for case in OUTCOMES])).orderBy("n").collect()
    )
    assert [(row.http_status, row.body, row.outcome) for row in rows] == OUTCOMES


def test_preserves_empty_elements_and_parses_cdata_as_text(spark):
    extra_fields = "<datafield/><datafield><subfield/><subfield><![CDATA[</a>]]></subfield></datafield>"
    (result,) = parse_bodies(
        spark, [to_marcxml(record()).replace("</record>", f"{extra_fields}</record>")]
    )
    assert result[2] == (
        (None, None, None, ()),
        (None, None, None, ((None, ""), (None, "</a>"))),
    )


def test_entity_expansion_skips_cdata_and_preserves_quotes_in_attributes(spark):
    extra_field = '<datafield tag="&q;"><subfield>&q;<![CDATA[&q;]]>&amp;q;</subfield></datafield>'
    body = to_marcxml(record()).replace("</record>", f"{extra_field}</record>")
    (result,) = parse_bodies(spark, [f"""<!DOCTYPE record [<!ENTITY q '"'>]>{body}"""])
    assert result[2] == (('"', None, None, ((None, '"&q;&q;'),)),)


def test_rejects_exponential_entity_expansion(spark):
    nested_entities = "".join(
        f'<!ENTITY e{n} "{f"&e{n + 1};" * 10}">' for n in range(5)
    )
    body = f'<!DOCTYPE r [{nested_entities}<!ENTITY e5 "{"x" * 10_000}">]>{XML.replace("Orchards", "&e0;")}'
    assert parse_bodies(spark, [body]) == [None]


def test_repetitive_input_causes_no_regex_stack_overflow_or_timeout(spark):
    fragments = [
        *"a <>&\"'-?]:",
        ' a="1"',
        "<a",
        "<a>",
        "<a/>",
        "</a>",
        "&a;",
        "<!--",
        "<!---->",
    ]
    fragments += [
        "<?a",
        "<?a?>",
        "<![CDATA[",
        "<![CDATA[]]>",
        "<!DOCTYPE a",
        "<subfield>",
        "<leader ",
    ]
    fragments += ['<!ENTITY a "b">', '<subfield code="a"></subfield>']
    templates = [
        "@" + XML,
        XML + "@",
        XML + "<@",
        "<?xml @?>" + XML,
        XML.replace("Orchards", "@"),
    ]
    templates += [
        '<!DOCTYPE a [<!ENTITY a "b">@]>' + XML,
        XML.replace("</data", "@</data", 1),
    ]
    bodies = [
        template.replace("@", fragment * (100_000 // len(fragment)))
        for template in templates
        for fragment in fragments
    ]
    responses_df = responses(spark, [(200, body) for body in bodies])
    start = time.monotonic()
    outcomes = bag(triaged(responses_df.repartition(4)), "outcome")
    assert (
        set(outcomes) == {("record",), ("invalid",)} and time.monotonic() - start < 60
    )


def test_matches_strict_parser_on_fuzzed_xml(spark):
    rng = random.Random(1)
    fragments = [
        *"<>&\"'/ \nx",
        "&amp;",
        "&#32;",
        "<!-- c -->",
        "<![CDATA[<]]>",
        "</x>",
        "\r\n",
        "",
    ]
    bodies = []
    for _ in range(2000):
        offset = rng.randrange(len(XML) + 1)
        bodies.append(
            XML[:offset] + rng.choice(fragments) + XML[offset + rng.choice([0, 0, 1]) :]
        )
    assert parse_bodies(spark, bodies) == [_parse_strictly(body) for body in bodies]


def test_matches_strict_parser_on_mutated_dtd_declarations(spark):
    declarations = [
        "<!ELEMENT a ((b | c+)*, (d, (e))?, f)+>",
        "<!ELEMENT a (#PCDATA | b | c)*><!ELEMENT b (#PCDATA)><!ELEMENT c EMPTY>",
        "<!ATTLIST a b CDATA #IMPLIED c (1|y) 'y' d IDREFS #FIXED '&lt;' e NOTATION (n) #REQUIRED>",
        """<!NOTATION n PUBLIC "-//A'"><!NOTATION m SYSTEM 'm'><!ENTITY p SYSTEM "p" NDATA n>""",
        """<!ENTITY % p "a &b; c"><!ENTITY q PUBLIC 'a' "b">""",
    ]
    mutations = [
        text[:offset] + fragment + text[offset + n_replaced :]
        for text in declarations
        for offset in range(len(text))
        for fragment, n_replaced in [
            ("", 1),
            *((fragment, 0) for fragment in " x()|,*%&<"),
        ]
    ]
    bodies = [
        f"<!DOCTYPE record [{text}]>{XML}" for text in [*declarations, *mutations]
    ]
    results = dict(zip(bodies, parse_bodies(spark, bodies)))
    assert [
        body[: -len(XML)] for body in bodies if results[body] != _parse_strictly(body)
    ] == []


def _parse_strictly(body):
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return None
    control_fields = [
        (f.get("tag"), f.text or "") for f in root.findall("controlfield")
    ]
    data_fields = [
        (
            *map(f.get, ("tag", "ind1", "ind2")),
            [(s.get("code"), s.text or "") for s in f],
        )
        for f in root.findall("datafield")
    ]
    is_complete = {"001", "008"} <= dict(control_fields).keys()
    return (
        plain((root.findtext("leader"), control_fields, data_fields))
        if is_complete
        else None
    )
