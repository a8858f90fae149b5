"""Feature extraction and member-copy classification rules for union catalogue records.

Member copy is a record that is complete enough to reuse. The rules operate on a few flat boolean
flag columns, so each record is traversed once regardless of how many rules are evaluated.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfready.functions import marc
from shelfready.functions.text import empty_if_null

# Verdicts and flags as they appear in the cache and on the picklists.
MEMBER = "member"
NOT_MEMBER = "in oclc but not member"
NOT_FOUND = "not found in oclc"
PCC_COPY = "042 pcc"
LC_COPY = "050 00"
NO = "no"

# Subject heading tags: the list currently in use, and the list in the written policy.
SUBJECT_TAGS = ("600", "610", "611", "650", "651", "654", "655", "656", "658", "677")
DOCUMENTED_SUBJECT_TAGS = (
    "600",
    "610",
    "611",
    *(f"65{n}" for n in range(10) if n != 3),
)

# The data fields that this module reads; a parser may skip all others.
RULE_INPUT_TAGS = ("040", "042", "050", "090", "6XX")

MEMBER_RULES = ("general", "dvd", "recap")
GUESS_COLUMNS = tuple(f"guess_{rule}" for rule in MEMBER_RULES)
FEATURE_COLUMNS = (
    "oclcnum",
    "elvi",
    "record_type",
    "erec",
    "lit",
    "lang",
    "cat_lang",
    "callno",
    "pcc",
    "lc_copy",
)


def features(record: str) -> dict[str, Column]:
    """Extract the features shown to cataloguers; all are ``''`` or ``no`` for a null record."""
    leader = f"{record}.leader"
    field_008 = marc.first_control(record, "008")
    call_numbers = F.concat(
        *(marc.subfield_values(record, tag, "a") for tag in ("050", "090"))
    )
    text_features = {
        "oclcnum": marc.first_control(record, "001"),
        "elvi": marc.slice_fixed_field(leader, 17),
        "record_type": marc.slice_fixed_field(leader, 6),
        "erec": marc.slice_fixed_field(field_008, 23),
        "lit": marc.slice_fixed_field(field_008, 33),
        "lang": marc.slice_fixed_field(field_008, 35, 37),
        "cat_lang": F.array_join(marc.subfield_values(record, "040", "b"), ", "),
        "callno": F.array_join(call_numbers, "|"),
    }
    last_auth_code = F.try_element_at(
        marc.subfield_values(record, "042", "a"), F.lit(-1)
    )
    is_lc = marc.has_field(record, "050", ind1="0") & marc.has_field(
        record, "050", ind2="0"
    )
    return {
        **{name: empty_if_null(text) for name, text in text_features.items()},
        "pcc": F.when(last_auth_code.rlike(r"(?iU)\A\s*pcc\s*\z"), PCC_COPY).otherwise(
            NO
        ),
        "lc_copy": F.when(is_lc, LC_COPY).otherwise(NO),
    }


def extract_rule_flags(
    record: str, subject_tags: Sequence[str] = SUBJECT_TAGS
) -> dict[str, Column]:
    """Extract the boolean flags used by the member-copy rules. Flags are never null."""
    field_008 = marc.first_control(record, "008")
    values_by_tag = {
        "050": [marc.subfield_values(record, "050", code) for code in "ab"],
        "090": [marc.subfields_at(record, "090", index) for index in (0, 1)],
    }
    # A call number whose first value has no digits, such as "LAW", is a placeholder.
    usable_050, usable_090 = (
        marc.has_field(record, tag)
        & F.coalesce(F.get(F.concat(*parts), 0).rlike("[0-9]"), F.lit(True))
        for tag, parts in values_by_tag.items()
    )
    return {
        "has_call_number": marc.has_field(record, tuple(values_by_tag)),
        "usable_call_number": usable_050 | usable_090,
        "has_subject": marc.has_field(record, subject_tags),
        "has_lc_subject": marc.has_field(record, "6XX", ind2="0"),
        "literary": is_literary(marc.slice_fixed_field(field_008, 33)),
        "electronic": empty_if_null(marc.slice_fixed_field(field_008, 23)).isin(
            "s", "o"
        ),
    }


def is_literary(form_code: Column | str) -> Column:
    """Check whether 008/33 indicates a literary form, which needs no subject heading."""
    return ~empty_if_null(form_code).isin("", "0", " ")


def passes_general_rule(
    call_number: str = "usable_call_number",
    subject: str = "has_subject",
    literary: str = "literary",
    electronic: str = "electronic",
) -> Column:
    """Evaluate the rule for printed material on flag columns; override inputs to test variants."""
    return F.expr(f"{call_number} AND ({subject} OR {literary}) AND NOT {electronic}")


def verdicts() -> dict[str, Column]:
    """Build one ``guess_<rule>`` column per rule from ``outcome`` and the flag columns."""
    has_subject_headings = F.expr("has_subject AND has_lc_subject")
    conditions = {
        "general": passes_general_rule(),
        "dvd": has_subject_headings | passes_general_rule(),
        "recap": has_subject_headings & F.expr("NOT has_call_number"),
    }
    has_record = F.expr("outcome = 'record'")
    fallback = F.expr(f"if(outcome = 'not_found', '{NOT_FOUND}', '')")
    return {
        f"guess_{rule}": F.when(~has_record, fallback)
        .when(condition, MEMBER)
        .otherwise(NOT_MEMBER)
        for rule, condition in conditions.items()
    }


def guess_for_rule() -> Column:
    """Select the verdict for the row's ``member_rule``, defaulting to the general rule."""
    return F.expr(
        "CASE member_rule WHEN 'dvd' THEN guess_dvd WHEN 'recap' THEN guess_recap"
        " ELSE guess_general END"
    )


def id_kind_for_rule() -> Column:
    """Return the lookup identifier type: standard number for videos, otherwise ISBN."""
    return F.expr("if(member_rule = 'dvd', 'sn', 'isbn')")
