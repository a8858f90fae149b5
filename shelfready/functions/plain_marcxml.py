"""Fast path for parsing MARCXML in the plain, fixed layout that most records use.

In this layout attributes have their usual order and quoting, and there are no entities, comments or
CDATA. Such a document is well-formed by construction and every attribute is at a fixed offset, so
regular expressions can parse it several times faster than an XML parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfready.functions.xml_syntax import CONTROL_CHARS, has_noncharacter

_INDENT = r"[ \n]*+"
_CHARACTER = rf"[^<>&\r{CONTROL_CHARS}]"
_NAMESPACE = r'(?: xmlns(?::marc)?="[\w:/.]*+")?'


def _element(name: str, attributes: str, content: str) -> str:
    return rf"(?:<\k<prefix>{name}{attributes}>{content}</\k<prefix>{name}>{_INDENT})"


_LEADER = _element("leader", "", f"{_CHARACTER}++")
_CONTROL = _element("controlfield", r' tag="\d{3}"', f"{_CHARACTER}*+")
_SUBFIELD = _element("subfield", r' code="\w"', f"{_CHARACTER}*+")
_FIELD = _element(
    "datafield", r' tag="\d{3}" ind1="[\w ]" ind2="[\w ]"', f"{_INDENT}{_SUBFIELD}*+"
)
_RECORD = _element("record", _NAMESPACE, f"{_INDENT}{_LEADER}{_CONTROL}*+{_FIELD}*+")

# The empty groups "wrapped" and "alone" ensure a collection's start and end tags occur together.
_DOCUMENT = (
    rf'\A(?:<\?xml version="1\.0" encoding="UTF-8"\?>)?{_INDENT}'
    rf"(?:<collection{_NAMESPACE}>{_INDENT}(?<wrapped>)|(?<alone>))"
    rf"(?=<(?<prefix>marc:|)){_RECORD}"
    rf"(?:\k<wrapped></collection>{_INDENT}|\k<alone>)\z"
)


def is_plain(xml: Column) -> Column:
    """Check whether the entire document is a single record in the plain layout."""
    return xml.rlike(_DOCUMENT) & ~has_noncharacter(xml)


def parse_plain_record(xml_col: str, tags: Sequence[str] | None) -> Column:
    """Parse the plain-layout record in ``xml_col``, filtering data fields by ``tags`` if given."""
    tag_pattern = (
        "" if tags is None else "|".join(tag.rstrip("X") for tag in tags) or "no tag"
    )
    control_pattern = r'controlfield tag="(...">[^<]*)'
    data_pattern = (
        rf'(?s)datafield tag="(?={tag_pattern})(..." ind1="." ind2=".">.*?)datafield>'
    )
    subfield_pattern = r'subfield code="(.">[^<]*)'
    return F.expr(f"""struct(
        regexp_extract({xml_col}, 'leader>([^<]*)') AS leader,
        transform(regexp_extract_all({xml_col}, '{control_pattern}'), f -> struct(
            substr(f, 1, 3) AS tag, substr(f, 6) AS value)) AS controlfields,
        transform(regexp_extract_all({xml_col}, '{data_pattern}'), f -> struct(
            substr(f, 1, 3) AS tag, substr(f, 12, 1) AS ind1, substr(f, 21, 1) AS ind2,
            transform(regexp_extract_all(f, '{subfield_pattern}'), s -> struct(
                substr(s, 1, 1) AS code, substr(s, 4) AS value)) AS subfields
        )) AS datafields)""")
