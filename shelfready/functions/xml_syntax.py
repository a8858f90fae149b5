"""Normalize XML constructs that Spark's parser skips or misreads into elements and plain text.

Malformed markup is left in place for the parser to reject. Every regex quantifier is possessive or
applies to single characters, which avoids recursion. Unterminated constructs match to the end of
the input, so nothing is scanned twice.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters forbidden by XML 1.0. Java matches a class of single characters much faster than ranges.
CONTROL_CHARS = "".join(
    rf"\x{code:02X}" for code in range(0x20) if chr(code) not in "\t\n\r"
)
NONCHARACTERS = "\ufffe\uffff"

# As in other parsers, nesting or expansion beyond these limits is treated as an attack.
MAX_ENTITY_DEPTH = 40
MAX_CONTENT_MODEL_DEPTH = 128
MAX_EXPANDED_BYTES = 8 << 20

_NAME_CHARACTER = r"[\p{L}\p{M}\p{N}_:.\xB7-]"
_NAME = rf"[\p{{L}}_:]{_NAME_CHARACTER}*+"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_BODY = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+"""


def _pseudo_attribute_pattern(name: str, value: str) -> str:
    return rf"""(?:\s++{name}\s*+=\s*+(?:"{value}"|'{value}'))"""


_DECLARATION = (
    rf"<\?xml{_pseudo_attribute_pattern('version', r'1\.[0-9]++')}{_pseudo_attribute_pattern('encoding', r'[A-Za-z][\w.-]*+')}?+"
    rf"{_pseudo_attribute_pattern('standalone', '(?:yes|no)')}?+\s*+\?>"
)
# A comment or a processing instruction.
_COMMENT_OR_PI = rf"<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?]){_NAME}(?:\s(?:[^?]++|\?(?!>))*+)?+\?>"


def _quoted_value_pattern(excluded_chars: str) -> str:
    reference = rf"&(?:{_NAME}|#[0-9]++|#x\p{{XDigit}}++);"
    return "(?:{})".format(
        "|".join(f"{q}(?:[^{excluded_chars}&{q}]++|{reference})*+{q}" for q in "\"'")
    )


def _group_pattern(item: str, separator: str) -> str:
    return rf"\(\s*+{item}(?:\s*+[{separator}]\s*+{item})*+\s*+\)"


_PUBLIC_CHARACTERS = r"\w \r\n()+,./:=?;!*#@$%-"
_PUBLIC_ID = (
    rf"""PUBLIC\s++(?:"['{_PUBLIC_CHARACTERS}]*+"|'[{_PUBLIC_CHARACTERS}]*+')"""
)
_EXTERNAL_ID = rf"(?:SYSTEM|{_PUBLIC_ID})\s++{_QUOTED}"
_ATTRIBUTE_TYPE = (
    r"CDATA|ID(?:REFS?+)?+|ENTITY|ENTITIES|NMTOKENS?+"
    rf"|NOTATION\s++{_group_pattern(_NAME, '|')}|{_group_pattern(f'{_NAME_CHARACTER}++', '|')}"
)
_ATTRIBUTE = rf"{_NAME}\s++(?:{_ATTRIBUTE_TYPE})\s++(?:#REQUIRED|#IMPLIED|(?:#FIXED\s++)?+{_quoted_value_pattern('<')})"
_MARKUP_DECLARATION = (
    rf"<!ENTITY\s++{_NAME}\s++(?:{_quoted_value_pattern('%')}|{_EXTERNAL_ID}(?:\s++NDATA\s++{_NAME})?+)\s*+>"
    rf"|<!ENTITY\s++%\s++{_NAME}\s++(?:{_quoted_value_pattern('%')}|{_EXTERNAL_ID})\s*+>"
    rf"""|<!ELEMENT\s++{_NAME}\s++[^<>"']++>"""
    rf"|<!ATTLIST\s++{_NAME}(?:\s++{_ATTRIBUTE})*+\s*+>"
    rf"|<!NOTATION\s++{_NAME}\s++(?:{_EXTERNAL_ID}|{_PUBLIC_ID})\s*+>|%{_NAME};"
)
# Element content models. Groups can nest, so they are validated from the innermost outward.
_PARTICLE = rf"{_NAME}[?*+]?+"
_FLAT_GROUP = rf"(?:{_group_pattern(_PARTICLE, '|')}|{_group_pattern(_PARTICLE, ',')})"
_MIXED_CONTENT = rf"\(\s*+#PCDATA\s*+(?:\)\*?+|(?:\|\s*+{_NAME}\s*+)++\)\*)"
_FLAT_CONTENT_MODEL = rf"EMPTY|ANY|{_MIXED_CONTENT}|{_FLAT_GROUP}[?*+]?+"
_DOCTYPE = rf"<!DOCTYPE\s++{_NAME}(?:\s++{_EXTERNAL_ID})?+\s*+(?:\[(?:\s++|{_COMMENT_OR_PI}|{_MARKUP_DECLARATION})*+]\s*+)?+>"
_MISC = rf"(?:\s++|{_COMMENT_OR_PI})*+"
_PROLOG = rf"\A\x{{FEFF}}?+(?:{_DECLARATION})?+{_MISC}(?:{_DOCTYPE}{_MISC})?+"

_PREDEFINED_ENTITY = "(?:amp|lt|gt|apos|quot)"
_ENTITY = rf"{_COMMENT_OR_PI}|<!ENTITY\s++(?!{_PREDEFINED_ENTITY}\s)({_NAME})\s++({_QUOTED})|{_QUOTED}"
_CONTENT_TOKEN = (
    r"(?s)<!\[CDATA\[.*?(?:]]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)"
    rf"|&{_NAME};|(?:[^<&]++|<(?![!?]))++|."
)

# Forbidden characters used as temporary placeholders for comments/PIs and for CDATA delimiters.
_WAS_ASIDE, _WAS_MARKUP = "\x01", "\x02"


def has_noncharacter(xml: Column) -> Column:
    """Return whether the text contains U+FFFE or U+FFFF, the two noncharacters XML forbids."""
    return xml.contains(NONCHARACTERS[0]) | xml.contains(NONCHARACTERS[1])


def strip_prolog(xml: Column) -> Column:
    """Remove the prolog and expand the entities it declares in the rest of the document.

    External entities are never fetched. Returns null if the text has a forbidden character,
    a malformed content model, or an attribute default that references an undeclared entity.
    """
    prolog = F.regexp_extract(xml, _PROLOG, 0)
    body = F.regexp_replace(xml, _PROLOG, "")
    expanded = F.when(
        xml.contains("<!ENTITY"), _expand_entities(prolog, body)
    ).otherwise(body)
    is_dtd_valid = ~xml.contains("<!DOCTYPE") | _has_valid_content_models(
        prolog
    ) & _has_valid_attribute_defaults(prolog)
    return F.when(
        is_dtd_valid & ~xml.rlike(f"[{CONTROL_CHARS}]") & ~has_noncharacter(xml),
        expanded,
    )


def strip_comments_and_pis(xml: Column) -> Column:
    """Remove comments and processing instructions, and convert CDATA sections to escaped text.

    Removed markup is replaced with empty CDATA so the surrounding text cannot form new markup.
    """

    def normalize_token(token: Column) -> Column:
        text = token.substr(
            F.lit(len("<![CDATA[") + 1), F.length(token) - len("<![CDATA[]]>")
        )
        escaped = _apply_replacements(text, {"&": "&amp;", "<": "&lt;"})
        placeholder = F.lit(_WAS_MARKUP)
        return (
            F.when(
                token.rlike(r"(?s)\A<!\[CDATA\[.*]]>\z"),
                F.concat(placeholder, escaped, placeholder),
            )
            .when(token.rlike(rf"\A(?:{_COMMENT_OR_PI})\z"), _WAS_ASIDE)
            .otherwise(token)
        )

    marked = F.array_join(F.transform(_parts(xml), normalize_token), "")
    trimmed = F.rtrim(marked, F.lit(f" \t\r\n{_WAS_ASIDE}"))
    normalized = F.regexp_replace(
        trimmed, f"[{_WAS_ASIDE}{_WAS_MARKUP}]", "<![CDATA[]]>"
    )
    return F.when(xml.contains("<!") | xml.contains("<?"), normalized).otherwise(xml)


def strip_nested_tags(xml: Column, *element_names: str) -> Column:
    """Replace all tags nested in the named elements, at any depth, with empty CDATA.

    The text is split before each start and end tag of those elements. If segment i is the k-th to
    begin with a start tag, i and k determine the nesting depth, so no running count is needed.
    """
    name_pattern = rf"(?:[^\s<>/:]++:)?+(?:{'|'.join(element_names)})(?=[\s/>])"
    segments = F.split(xml, rf"(?=</{name_pattern}|<{name_pattern}{_TAG_BODY}(?<!/)>)")
    indexed = F.transform(
        segments, lambda text, i: F.struct(i.alias("i"), text.alias("text"))
    )

    def opens_element(segment: Column) -> Column:
        return (segment.i > 0) & ~segment.text.startswith("</")

    def strip_tags(segment: Column, prefix_pattern: str = "") -> Column:
        text = F.regexp_replace(
            segment.text, f"{prefix_pattern}<{_TAG_BODY}>", "<![CDATA[]]>"
        )
        return segment.withField("text", text)

    def flatten_start_segment(segment: Column, k: Column) -> Column:
        is_nested = segment.i <= 2 * k
        return F.when(is_nested, strip_tags(segment)).otherwise(
            strip_tags(segment, r"(?!\A)")
        )

    def flatten_end_segment(segment: Column, k: Column) -> Column:
        return F.when(segment.i > 2 * k, strip_tags(segment)).otherwise(segment)

    flattened = F.concat(
        F.transform(F.filter(indexed, opens_element), flatten_start_segment),
        F.transform(
            F.filter(indexed, lambda segment: ~opens_element(segment)),
            flatten_end_segment,
        ),
    )
    may_have_nested_tags = xml.rlike(rf"<(?=[^/][^<]*+<[^/]){name_pattern}")
    return F.when(
        may_have_nested_tags, F.array_join(F.sort_array(flattened).text, "")
    ).otherwise(xml)


def _has_valid_attribute_defaults(prolog: Column) -> Column:
    attlist_pattern = (
        rf"""{_COMMENT_OR_PI}|<!ATTLIST((?:[^>"']++|{_QUOTED})*+)|{_QUOTED}"""
    )
    attlists = F.array_join(F.regexp_extract_all(prolog, F.lit(attlist_pattern), 1), "")
    referenced_entities = F.regexp_extract_all(
        attlists, F.lit(f"&(?!{_PREDEFINED_ENTITY};)({_NAME});"), 1
    )
    return (
        F.size(
            F.array_except(
                referenced_entities, F.regexp_extract_all(prolog, F.lit(_ENTITY), 1)
            )
        )
        == 0
    )


def _has_valid_content_models(prolog: Column) -> Column:
    element_pattern = rf"{_COMMENT_OR_PI}|<!ELEMENT\s++{_NAME}\s++([^>]++>)|{_QUOTED}"
    models = F.array_join(F.regexp_extract_all(prolog, F.lit(element_pattern), 1), "")
    inner_group = rf"(?<=[\s(|,]){_FLAT_GROUP}(?=[\s)|,?*+])"
    depth = F.least(
        F.regexp_count(models, F.lit(r"\(")), F.lit(MAX_CONTENT_MODEL_DEPTH)
    )
    flattened = F.aggregate(
        F.array_repeat(F.lit(0), depth),
        models,
        lambda acc, _: F.regexp_replace(acc, inner_group, "x"),
    )
    return flattened.rlike(rf"\A(?:(?:{_FLAT_CONTENT_MODEL})\s*+>)*+\z")


def _parts(xml: Column) -> Column:
    return F.regexp_extract_all(xml, F.lit(_CONTENT_TOKEN), 0)


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _expand_entities(prolog: Column, body: Column) -> Column:
    """Expand entity references level by level up to the depth limit; return null if too large."""

    def to_replacement_text(quoted: Column) -> Column:
        # Character references count as markup here, and quotes must not terminate an attribute.
        value = quoted.substr(F.lit(2), F.length(quoted) - 2)
        value = F.regexp_replace(value, "&#0*+60;|&#x0*+3[cC];", "<")
        value = F.regexp_replace(value, "&#0*+38;|&#x0*+26;", "&")
        escaped = _apply_replacements(value, {'"': "&quot;", "'": "&apos;"})
        return F.when(value.contains("<"), value).otherwise(escaped)

    def build_state(
        references: Column, values: Column, text: Column, previous_text: Column
    ) -> Column:
        fields = {
            "references": references,
            "values": values,
            "text": text,
            "before": previous_text,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def expand_one_level(state: Column, _: Column) -> Column:
        def resolve_reference(token: Column) -> Column:
            index = F.array_position(state.references, token).cast("int") - 1
            return F.coalesce(
                F.when(token.startswith("&"), F.get(state.values, index)), token
            )

        tokens = F.transform(_parts(state.text), resolve_reference)
        n_bytes = F.aggregate(
            tokens,
            F.lit(0).cast("long"),
            lambda acc, token: acc + F.octet_length(token),
        )
        text = F.when(n_bytes <= MAX_EXPANDED_BYTES, F.array_join(tokens, ""))
        has_converged = state.text.eqNullSafe(state.before)
        return F.when(has_converged, state).otherwise(
            build_state(state.references, state.values, text, state.text)
        )

    names, values = (
        F.regexp_extract_all(prolog, F.lit(_ENTITY), group) for group in (1, 2)
    )
    references = F.transform(
        names, lambda name: F.when(name != "", F.format_string("&%s;", name))
    )
    initial_state = build_state(
        references, F.transform(values, to_replacement_text), body, F.lit("")
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_ENTITY_DEPTH), initial_state, expand_one_level
    ).text
