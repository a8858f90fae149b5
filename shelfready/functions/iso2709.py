"""Encode and decode nested MARC records in the ISO 2709 exchange format, entirely in the JVM.

A record consists of a 24-character leader, a directory with each field's tag, length and offset,
and the fields themselves. Lengths and offsets are measured in UTF-8 bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.functions.evaluation import with_pushdown_barrier

RECORD_TERMINATOR = "\x1d"
MAX_FIELD_BYTES = 9_999
MAX_RECORD_BYTES = 99_999

_RECORD_END = "chr(29)"
_FIELD_END = "chr(30)"
_SUBFIELD_START = "chr(31)"
_LEADER_BYTES = 24
_DIRECTORY_ENTRY_BYTES = 12


def encode(df: DataFrame) -> DataFrame:
    """Serialize ``marc`` to ISO 2709, adding ``outcome``, ``n_bytes`` and ``record`` columns.

    The outcome is ``malformed`` unless the leader has 24 printable ASCII characters, each tag has
    three, each indicator and code has one, and no value contains any of the three separators.
    A well-formed record is ``too_long`` if it or any field exceeds the maximum length, and
    ``written`` otherwise. ``n_bytes`` and ``record`` are null unless the outcome is ``written``.
    Null values and arrays are treated as empty.
    """

    def is_printable(text: str, length: int) -> str:
        return rf"({text} RLIKE r'\A[ -~]{{{length}}}\z') IS TRUE"

    def has_no_separators(value: str) -> str:
        return rf"({value} RLIKE r'[\x1D-\x1F]') IS NOT TRUE"

    control_fields, data_fields, subfields = (
        f"coalesce({name}, array())"
        for name in ("marc.controlfields", "marc.datafields", "f.subfields")
    )
    is_well_formed = f"""{is_printable("marc.leader", _LEADER_BYTES)}
        AND forall({control_fields}, f -> {is_printable("f.tag", 3)} AND {has_no_separators("f.value")})
        AND forall({data_fields}, f ->
            {is_printable("f.tag", 3)} AND {is_printable("f.ind1", 1)} AND {is_printable("f.ind2", 1)}
            AND forall({subfields}, s -> {is_printable("s.code", 1)} AND {has_no_separators("s.value")}))"""
    encoded_subfields = f"transform({subfields}, s -> concat_ws('', {_SUBFIELD_START}, s.code, s.value))"
    entry = (
        "concat(f.tag, lpad(octet_length(f.text), 4, '0'), lpad(so_far.start, 5, '0'))"
    )
    directory = f"""aggregate(fields, (0 AS start, '' AS entries), (so_far, f) -> (
        so_far.start + octet_length(f.text) AS start, so_far.entries || {entry} AS entries))"""
    column_exprs = {
        "fields": f"""concat(
            transform({control_fields}, f -> (f.tag, concat_ws('', f.value, {_FIELD_END}) AS text)),
            transform({data_fields}, f -> (
                f.tag, concat_ws('', f.ind1, f.ind2, {encoded_subfields}, {_FIELD_END}) AS text)))""",
        "base": f"{_LEADER_BYTES} + {_DIRECTORY_ENTRY_BYTES}L * size(fields) + 1",
        "total": "aggregate(fields, base + 1, (n, f) -> n + octet_length(f.text))",
        "outcome": f"""CASE
            WHEN NOT ({is_well_formed}) THEN 'malformed'
            WHEN total > {MAX_RECORD_BYTES}
                OR exists(fields, f -> octet_length(f.text) > {MAX_FIELD_BYTES}) THEN 'too_long'
            ELSE 'written' END""",
        "n_bytes": "if(outcome = 'written', int(total), null)",
        # 'a22': UTF-8, two indicators, one-character codes. '4500': directory entry field widths.
        "record": f"""if(outcome != 'written', null, concat(
            lpad(total, 5, '0'), substr(marc.leader, 6, 4), 'a22',
            lpad(base, 5, '0'), substr(marc.leader, 18, 3), '4500',
            {directory}.entries, {_FIELD_END}, array_join(fields.text, ''), {_RECORD_END}))""",
    }
    return _with_result_columns(df, column_exprs, "outcome", "n_bytes", "record")


def decode(df: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into a new ``marc`` column, null for corrupt records.

    A record is corrupt if a declared length or offset does not match its bytes, if a data field
    does not consist of exactly indicators and subfields, or if it is not valid UTF-8. Fields are
    returned in directory order, and tags starting with 00 are treated as control fields.
    """
    header_pattern = r"\A[0-9]{5}[ -~]{7}[0-9]{5}[ -~]{7}(?:[ -~]{3}[0-9]{9})*+\x1E\z"
    control_pattern = r"\A[^\x1E]*+\x1E\z"
    data_pattern = r"\A[^\x1E\x1F]{2}(?:\x1F[^\x1E]*+)?+\x1E\z"
    is_control = "startswith(f.tag, '00')"
    column_exprs = {
        "base": "try_cast(string(substr(content, 13, 5)) AS int)",
        "heading": f"regexp_substr(string(substr(content, 1, base)), r'{header_pattern}')",
        "entries": f"""transform(
            regexp_extract_all(substr(heading, {_LEADER_BYTES + 1}), '.{{{_DIRECTORY_ENTRY_BYTES}}}', 0),
            e -> (int(substr(e, 8)) AS start, int(substr(e, 4, 4)) AS size, left(e, 3) AS tag))""",
        "fields": """transform(entries, e -> (
            e.tag, string(substr(content, base + e.start + 1, e.size)) AS text))""",
        # Sorted by offset, the fields must be contiguous up to the record terminator.
        "covered": "aggregate(sort_array(entries), 0, (n, e) -> if(e.start = n, n + e.size, null))",
        "is_sound": f"""int(left(heading, 5)) = length(content)
            AND string(substr(content, base + covered + 1)) = {_RECORD_END}
            AND is_valid_utf8(string(content))
            AND forall(fields, f -> if(
                {is_control}, f.text RLIKE r'{control_pattern}', f.text RLIKE r'{data_pattern}'))""",
        "marc": rf"""if(is_sound, struct(
            left(heading, {_LEADER_BYTES}) AS leader,
            transform(filter(fields, f -> {is_control}), f -> (
                f.tag, left(f.text, length(f.text) - 1) AS value)) AS controlfields,
            transform(filter(fields, f -> NOT {is_control}), f -> (
                f.tag, substr(f.text, 1, 1) AS ind1, substr(f.text, 2, 1) AS ind2,
                transform(regexp_extract_all(f.text, r'\x1F([^\x1E\x1F]*+)'), s -> (
                    left(s, 1) AS code, substr(s, 2) AS value)) AS subfields
            )) AS datafields), null)""",
    }
    return _with_result_columns(df, column_exprs, "marc")


def _with_result_columns(
    df: DataFrame, column_exprs: dict[str, str], *result_cols: str
) -> DataFrame:
    staged_df = df
    for name, expr in column_exprs.items():
        staged_df = staged_df.withColumn(name, F.expr(expr))
    return staged_df.select(
        *df.columns,
        with_pushdown_barrier(**{name: F.col(name) for name in result_cols}),
    )
