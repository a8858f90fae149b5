"""Helpers for call numbers with an LC class prefix: 1-3 capitals and a number, e.g. QA76.73."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LC_CLASS_PATTERN = r"\A([A-Z]{1,3})(?=[0-9])0*+([0-9]*+)(?:\.([0-9]++))?+"


def has_lc_class(call_number: Column) -> Column:
    """Check whether the call number starts with an LC class."""
    return call_number.rlike(_LC_CLASS_PATTERN)


def extract_call_number(datafields: str) -> Column:
    """Return $a and $b of the first 050 (else 090) whose $a starts with an LC class, or null."""

    def first_value(field: Column, code: str) -> Column:
        non_empty = F.filter(
            field.subfields, lambda sub: (sub.code == code) & (sub.value != "")
        )
        return F.get(non_empty, 0).value

    def get_call_numbers(tag: str) -> Column:
        fields = F.filter(
            datafields, lambda f: (f.tag == tag) & has_lc_class(first_value(f, "a"))
        )
        return F.transform(
            fields, lambda f: F.concat_ws(" ", *(first_value(f, c) for c in "ab"))
        )

    return F.get(F.concat(get_call_numbers("050"), get_call_numbers("090")), 0)


def shelf_key(call_number: Column) -> Column:
    """Build a shelf-order sort key: class letters, then class number, then the remaining text.

    The number is compared as digit strings, so it is exact at any length: PR9.50 equals PR09.5,
    and both sort before PR10.
    """
    letters, whole, fraction = (
        F.regexp_extract(call_number, _LC_CLASS_PATTERN, n) for n in (1, 2, 3)
    )
    return F.struct(
        letters.alias("letters"),
        F.length(whole).alias("n_digits"),
        whole.alias("whole"),
        F.rtrim(fraction, F.lit("0")).alias("fraction"),
        F.trim(F.regexp_replace(call_number, _LC_CLASS_PATTERN, "")).alias("rest"),
    )
