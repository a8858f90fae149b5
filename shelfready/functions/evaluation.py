"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator that blocks predicate pushdown, for use in a ``select``.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference, which would parse a document several times. Generator output is not inlined.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
