"""Parse, validate and normalize manually entered ISBNs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DUMMY_ISBN = "0000000000"

_WEIGHTS_10 = range(10, 0, -1)
_WEIGHTS_13 = (1, 3) * 6 + (1,)


def normalize_isbn(raw_isbn: Column | str) -> Column:
    """Extract the leading digits and X in uppercase, removing hyphens and leading whitespace."""
    return F.translate(F.regexp_extract(raw_isbn, r"^\s*([0-9Xx-]*)", 1), "x-", "X")


def isbn_state(raw_col: str, isbn_col: str) -> Column:
    """Classify an ISBN as ``missing``, ``dummy``, ``malformed``, ``bad_check`` or ``valid``.

    ``raw_col`` holds the value as entered and ``isbn_col`` its :func:`normalize_isbn` result.
    """
    return F.expr(f"""
        CASE WHEN coalesce({raw_col}, '') = '' THEN 'missing'
             WHEN {isbn_col} = '{DUMMY_ISBN}' THEN 'dummy'
             WHEN {isbn_col} RLIKE '^[0-9]{{9}}[0-9X]$'
                 THEN if(({_weighted_sum_sql(isbn_col, _WEIGHTS_10)}) % 11 = 0, 'valid', 'bad_check')
             WHEN {isbn_col} RLIKE '^97[89][0-9]{{10}}$'
                 THEN if(({_weighted_sum_sql(isbn_col, _WEIGHTS_13)}) % 10 = 0, 'valid', 'bad_check')
             ELSE 'malformed' END""")


def to_isbn13(isbn_col: str) -> Column:
    """Convert the valid, normalized ISBN in ``isbn_col`` to ISBN-13."""
    prefix = f"concat('978', left({isbn_col}, 9))"
    check_digit = f"string(pmod(-({_weighted_sum_sql(prefix, _WEIGHTS_13[:12])}), 10))"
    return F.expr(
        f"if(length({isbn_col}) = 13, {isbn_col}, concat({prefix}, {check_digit}))"
    )


def looks_numeric(identifier: Column | str) -> Column:
    """Return false if there is a letter or colon (e.g. ``cloth:``), ignoring one trailing X."""
    return ~F.regexp_replace(identifier, r"[xX]\z", "").rlike("[A-Za-z:]")


def _weighted_sum_sql(digits_sql: str, weights: Iterable[int]) -> str:
    return " + ".join(
        f"{weight} * (instr('0123456789X', substring({digits_sql}, {position}, 1)) - 1)"
        for position, weight in enumerate(weights, start=1)
    )
