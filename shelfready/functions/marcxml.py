"""Convert between MARCXML and nested records, entirely in the JVM.

Spark's ``from_xml`` handles arbitrary input but is too lenient for MARC on its own: it drops
whitespace-only values, loses text before a comment or nested element, does not resolve declared
entities, and accepts trailing content after the root element. This module and ``xml_syntax`` work
around those limitations. Records in the plain layout use the fast path in ``plain_marcxml``.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.functions import xml_syntax
from shelfready.functions.evaluation import with_pushdown_barrier
from shelfready.functions.plain_marcxml import parse_plain_record, is_plain

# Captures an element's local name, without the namespace prefix.
_TAG_NAME_PATTERN = r"(?:[^\s<>/:]++:)?+([^\s<>/]++)"
_TEXT_ELEMENTS = ("leader", "controlfield", "subfield")

_RECORD_ELEMENT = (
    "struct<leader: array<string>, controlfield: array<struct<_tag: string, _VALUE: string>>,"
    " datafield: array<struct<_tag: string, _ind1: string, _ind2: string,"
    " subfield: array<struct<_code: string, _VALUE: string>>>>>"
)
_ENVELOPE_SCHEMA = (
    f"record array<{_RECORD_ELEMENT}>, collection array<struct<record: array<{_RECORD_ELEMENT}>>>,"
    " diagnostics array<struct<_xmlns: string>>, _corrupt_record string"
)
_READ_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def with_parsed_document(
    df: DataFrame, xml: Column, tags: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``xml`` and add the ``marc`` and ``is_diagnostics`` columns.

    The root element may be a ``record``, a ``collection`` (whose records are merged into one) or
    ``diagnostics``. Any other root, or malformed XML, yields null and false respectively.
    If ``tags`` is given, e.g. ``("050", "6XX")``, other data fields may be skipped for speed.
    """
    staged_df = df.withColumn("text", xml)
    for columns in _build_parsing_steps():
        staged_df = staged_df.withColumns(columns)
    marc = F.when(F.col("plain"), parse_plain_record("text", tags)).otherwise(
        _merge_records("records")
    )
    result_cols = with_pushdown_barrier(
        marc=marc, is_diagnostics=F.col("is_diagnostics")
    )
    return staged_df.select(*df.columns, result_cols)


@cache
def _build_parsing_steps() -> list[dict[str, Column]]:
    """Build the columns that derive ``records`` from ``text``. Cached because building is slow."""
    n_roots = """CASE outer_name WHEN 'record' THEN size(envelope.record)
                                 WHEN 'collection' THEN size(envelope.collection)
                                 WHEN 'diagnostics' THEN size(envelope.diagnostics) END"""
    is_valid = f"envelope._corrupt_record IS NULL AND {n_roots} = 1"
    result_exprs = {
        "is_diagnostics": f"({is_valid} AND outer_name = 'diagnostics') IS TRUE",
        "records": f"""CASE WHEN {is_valid}
            THEN coalesce(envelope.record, get(envelope.collection, 0).record) END""",
    }
    raw_xml = F.col("text")
    stripped_xml = F.col("bare")
    flattened_xml = xml_syntax.strip_nested_tags(stripped_xml, *_TEXT_ELEMENTS)
    return [
        {"plain": is_plain(raw_xml)},
        {"bare": F.when(~F.col("plain"), xml_syntax.strip_prolog(raw_xml))},
        {"bare": xml_syntax.strip_comments_and_pis(stripped_xml)},
        {"flat": flattened_xml, "outer_name": _extract_root_name("bare")},
        {"envelope": _parse_with_envelope("bare", "flat")},
        {name: F.expr(sql) for name, sql in result_exprs.items()},
    ]


def parse_record_strict(df: DataFrame, xml_col: str) -> DataFrame:
    """Replace ``xml_col`` with a parsed ``marc`` column; invalid non-null input fails the job."""
    error_sql = f"raise_error(concat('not a well-formed MARCXML record: ', {xml_col}))"
    validated = F.expr(f"if(marc IS NULL AND {xml_col} IS NOT NULL, {error_sql}, marc)")
    return (
        with_parsed_document(df, F.col(xml_col))
        .withColumn("marc", validated)
        .drop("is_diagnostics", xml_col)
    )


def to_xml_row(record: str) -> Column:
    """Convert the named record column to a struct that Spark's XML writers serialize as MARCXML.

    A null value becomes an empty element, and characters that XML 1.0 forbids are dropped.
    """

    def sanitize(text: str) -> str:
        return f"regexp_replace({text}, r'[{xml_syntax.CONTROL_CHARS}{xml_syntax.NONCHARACTERS}]', '')"

    return F.expr(f"""struct(
        coalesce({sanitize(f"{record}.leader")}, '') AS leader,
        transform({record}.controlfields, f -> struct(
            {sanitize("f.tag")} AS _tag, {sanitize("f.value")} AS _VALUE)) AS controlfield,
        transform({record}.datafields, f -> struct(
            {sanitize("f.tag")} AS _tag, {sanitize("f.ind1")} AS _ind1, {sanitize("f.ind2")} AS _ind2,
            transform(f.subfields, s -> struct(
                {sanitize("s.code")} AS _code, {sanitize("s.value")} AS _VALUE)) AS subfield
        )) AS datafield)""")


def _extract_root_name(xml_col: str) -> Column:
    """Return the first tag's name if the document ends with a tag of the same name, else null."""
    first_tag = F.regexp_extract(xml_col, rf"\A\s*<{_TAG_NAME_PATTERN}", 1)
    last_tag = F.regexp_extract(
        F.substring_index(xml_col, "<", -1), rf"\A/?{_TAG_NAME_PATTERN}[^>]*>\s*\z", 1
    )
    return F.when(first_tag == last_tag, last_tag)


def _parse_with_envelope(xml_col: str, flattened_col: str) -> Column:
    """Parse XML inside an envelope element, so all input is read and extra roots are detectable.

    A sentinel period is inserted before each end tag to preserve whitespace-only values. If nested
    tags were stripped to produce ``flattened_col``, the original XML is appended for validation
    only. If the input contains the envelope name, the name is suffixed with the input's hash so
    that the input cannot close the envelope early.
    """
    name = f"if(contains({xml_col}, 'whole-body'), 'whole-body-' || sha2({xml_col}, 256), 'whole-body')"
    wrapped_xml = F.expr(f"""concat(
        '<', {name}, '>',
        replace({flattened_col}, '</', '.</'),
        if({flattened_col} = {xml_col}, '', concat('<again-', {name}, '>', {xml_col}, '</again-', {name}, '>')),
        '</', {name}, '>')""")
    return F.from_xml(wrapped_xml, _ENVELOPE_SCHEMA, _READ_OPTIONS)


def _merge_records(records: str) -> Column:
    """Merge parsed ``record`` elements into one nested record and strip the sentinel periods."""

    def strip_sentinel(value: str) -> str:
        return f"coalesce(left({value}, length({value}) - 1), '')"

    def flatten_elements(name: str) -> str:
        return f"flatten(array_compact({records}.{name}))"

    return F.expr(f"""if({records} IS NULL, null, struct(
        get(array_remove(transform({flatten_elements("leader")}, v -> {strip_sentinel("v")}), ''), 0) AS leader,
        transform({flatten_elements("controlfield")}, f -> struct(
            f._tag AS tag, {strip_sentinel("f._VALUE")} AS value)) AS controlfields,
        transform({flatten_elements("datafield")}, f -> struct(
            f._tag AS tag, f._ind1 AS ind1, f._ind2 AS ind2,
            transform(coalesce(f.subfield, array()), s -> struct(
                s._code AS code, {strip_sentinel("s._VALUE")} AS value)) AS subfields
        )) AS datafields))""")
