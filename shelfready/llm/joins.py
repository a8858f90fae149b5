"""Size-aware join of a corpus with a lookup table, such as per-source or per-host settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.operators.skew import skew_safe_join

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 64


def join_small_or_large(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``lookup`` if it is small enough, otherwise use a skew-safe shuffle join.

    The size is estimated up front, as Spark would only learn it after starting to shuffle the corpus.
    """
    lookup = materialize(lookup)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ROW
    (n_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    return skew_safe_join(rows, lookup.hint("merge"), on, how)
