"""Access to the parts of a nested MARC record, as JVM expressions.

Each function takes the name of a column of :data:`RECORD_TYPE`. A null record or a null list has
no fields, null and empty values count as absent, and nothing is trimmed: blanks are real codes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfready.functions.text import null_if_empty, to_sql_list

RECORD_TYPE = (
    "struct<leader: string,"
    " controlfields: array<struct<tag: string, value: string>>,"
    " datafields: array<struct<tag: string, ind1: string, ind2: string,"
    " subfields: array<struct<code: string, value: string>>>>>"
)

# One tag, several tags, or a block of tags such as "6XX".
Tags = str | Sequence[str]


def data_fields(record: str, tags: Tags, *, exclude: bool = False) -> Column:
    """The data fields with one of the tags or, with ``exclude``, all the others."""
    wanted = "IS NOT TRUE" if exclude else "IS TRUE"
    return F.expr(_fields(record, f"({_field_predicate_sql(tags)}) {wanted}"))


def has_field(record: str, tags: Tags, **indicators: str) -> Column:
    """Whether some data field has one of the tags and the given ``ind1`` or ``ind2``."""
    return F.expr(
        f"exists({record}.datafields, f -> {_field_predicate_sql(tags, **indicators)}) IS TRUE"
    )


def subfield_values(
    record: str, tags: Tags, code: str | None = None, **indicators: str
) -> Column:
    """The values of one subfield code, or of all codes, in the order of the record."""
    fields = _fields(
        record,
        f"{_field_predicate_sql(tags, **indicators)} AND f.subfields IS NOT NULL",
    )
    has_code = "true" if code is None else f"s.code = {to_sql_list(code)}"
    return F.expr(
        f"filter(flatten({fields}.subfields), s -> {has_code} AND s.value != '').value"
    )


def first_subfield(record: str, tags: Tags, code: str) -> Column:
    """The first value of a subfield in any field with one of the tags, or null."""
    return F.get(subfield_values(record, tags, code), 0)


def subfields_at(record: str, tags: Tags, index: int) -> Column:
    """The value at a position, counted from 0, of each field with the tag, whatever its code."""
    values = f"transform({_fields(record, _field_predicate_sql(tags))}, f -> get(f.subfields, {index}).value)"
    return F.expr(f"filter({values}, v -> v != '')")


def control_values(record: str, tag: str) -> Column:
    """The values of all control fields with the tag."""
    fields = f"filter({record}.controlfields, f -> {_field_predicate_sql(tag)} AND f.value != '')"
    return F.expr(f"coalesce({fields}.value, array())")


def first_control(record: str, tag: str) -> Column:
    """The first value of a control field, or null."""
    return F.get(control_values(record, tag), 0)


def tag_text(record: str, tag: str) -> Column:
    """All values under a tag joined by blanks, without codes or indicators; null if none."""
    is_control = tag.startswith("00")
    values = control_values(record, tag) if is_control else subfield_values(record, tag)
    return null_if_empty(F.array_join(values, " "))


def slice_fixed_field(
    fixed_field: Column | str, first: int, last: int | None = None
) -> Column:
    """Characters of a leader or 008, counted from 0 as MARC does, as far as they are present."""
    return F.substring(
        fixed_field, first + 1, (first if last is None else last) - first + 1
    )


def title_proper(record: str) -> Column:
    """The title, 245$a."""
    return first_subfield(record, "245", "a")


def publication_place(record: str) -> Column:
    """The code of the place of publication, 008/15-17, or null."""
    return null_if_empty(slice_fixed_field(first_control(record, "008"), 15, 17))


def _field_predicate_sql(tags: Tags, **indicators: str) -> str:
    if not isinstance(tags, str):
        has_tag = f"f.tag IN ({to_sql_list(*tags)})"
    elif tags.endswith("X"):
        has_tag = f"startswith(f.tag, {to_sql_list(tags.rstrip('X'))})"
    else:
        has_tag = f"f.tag = {to_sql_list(tags)}"
    has_indicators = [
        f"f.{name} = {to_sql_list(value)}" for name, value in indicators.items()
    ]
    return " AND ".join([has_tag, *has_indicators])


def _fields(record: str, condition: str) -> str:
    return f"coalesce(filter({record}.datafields, f -> {condition}), array())"
