"""String cleaning helpers. Here ``\\s`` matches only ASCII whitespace, not no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_SUBFIELD_DELIMITER = "\N{DOUBLE DAGGER}"


def to_sql_list(*values: str) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def null_if_empty(text: Column | str) -> Column:
    """Replace ``''`` with null. A blank is preserved because it is a valid MARC code."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return F.coalesce(text, F.lit(""))


def first_token(text: Column | str) -> Column:
    """Return the leading run of non-whitespace characters, or null if there is none.

    For example, this extracts the ISBN from ``0306406152 (pbk.)``. Leading whitespace yields null.
    """
    return F.regexp_substr(text, F.lit(r"^\S+"))


def repair_utf8(raw: Column | str) -> Column:
    """Decode UTF-8, dropping invalid sequences and replacement characters; null becomes ``''``."""
    column = F.col(raw) if isinstance(raw, str) else raw
    valid_utf8 = F.make_valid_utf8(column.cast("string"))
    return empty_if_null(F.replace(valid_utf8, F.lit(_REPLACEMENT_CHARACTER)))


def strip_delimiters(call_number: Column | str) -> Column:
    """Remove subfield delimiters between two whitespace characters, along with that whitespace."""
    return F.regexp_replace(call_number, rf"\s{_SUBFIELD_DELIMITER}\s", "")


def strip_trailing(text: Column | str, characters: str) -> Column:
    """Strip any trailing ``characters`` from the text."""
    return F.rtrim(text, F.lit(characters))


def word_set(text: Column | str) -> Column:
    """Return the sorted, distinct lowercase words, split on ASCII whitespace and punctuation."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\s\p{Punct}]+"), 0)
    return F.sort_array(F.array_distinct(words))


def to_spreadsheet_text(text: Column | str) -> Column:
    """Wrap a value as ``="text"`` so that spreadsheets preserve leading zeros."""
    return F.concat(F.lit('="'), empty_if_null(text), F.lit('"'))


def from_spreadsheet_text(cell: Column | str) -> Column:
    """Reverse :func:`to_spreadsheet_text`; unwrapped cells are returned unchanged."""
    return F.regexp_replace(cell, r'(?s)\A="(.*)"\z', "$1")
