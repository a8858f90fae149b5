"""Best-fit bin packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing needs only one count per length,
and the size of the plan is bounded by the capacity alone. Each piece is then assigned a slot by its
rank among pieces of the same length. Ranks follow a seeded hash, so the output is deterministic
regardless of partitioning or cluster, and a different seed packs different pieces together.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.llm.arrays import to_list_array, lengths_to_offsets, positions_in_runs
from shelfready.llm.text_encoder import TextEncoder
from shelfready.llm.texts import map_texts
from shelfready.operators.skew import with_global_row_index
from shelfready.sources.tables import create_small_table

DEFAULT_CAPACITY = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)
_SUMMARY_SCHEMA = "n_pieces long, n_tokens long, n_sequences long, fewest_sequences long, n_padding long"


class SlotRange(NamedTuple):
    """Slots for consecutive ranks of one length, across consecutive sequences with the same layout.

    Each sequence holds ``per_sequence`` contiguous pieces, starting at ``offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def pack(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    capacity: int = DEFAULT_CAPACITY,
    seed: int = 0,
) -> DataFrame:
    """Pack the corpus into sequences of at most ``capacity`` tokens.

    See :func:`assemble_sequences` for the output columns. Empty input produces no sequences.
    ``seed`` shuffles pieces of equal length between slots but does not affect sequence lengths.
    """
    pieces = cut(docs, encoder, eos_id, capacity)
    return assemble_sequences(
        place(pieces, capacity, _shuffle_key(seed, F.crc32("token_ids")))
    )


def layout(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    capacity: int = DEFAULT_CAPACITY,
    seed: int = 0,
) -> DataFrame:
    """Return the placements :func:`pack` uses, shuffling checksum ``ids_crc32`` in place of ids."""
    pieces = cut(docs, encoder, eos_id, capacity).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return place(
        pieces.drop("token_ids"), capacity, _shuffle_key(seed, F.col("ids_crc32"))
    )


def cut(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``capacity`` tokens.

    The last piece may be shorter. Each has ``doc_id``, its index ``piece``, its ``start`` offset in
    the document, its ``length`` and ``token_ids``, as little-endian unsigned 32-bit integers. Null
    or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows with a null
    id are processed like any other.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")

    def tokenize_and_split(texts: pa.StringArray) -> list[pa.Array]:
        encoded = encoder(texts)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
            np.cumsum(token_counts),
            eos_id,
        )
        n_pieces = token_counts // capacity + 1
        row_indices = np.repeat(np.arange(len(texts)), n_pieces)
        piece_indices = positions_in_runs(row_indices)
        lengths = np.minimum(
            capacity, token_counts[row_indices] + 1 - piece_indices * capacity
        )
        buffers = map(
            pa.py_buffer,
            (_TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths), token_ids),
        )
        token_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(row_indices), [None, *buffers]
        )
        pieces = pa.StructArray.from_arrays(
            [piece_indices, piece_indices * capacity, lengths, token_bytes],
            ["piece", "start", "length", "token_ids"],
        )
        return [to_list_array(pieces, n_pieces)]

    return map_texts(docs, tokenize_and_split, _PIECES_SCHEMA).select(
        "doc_id", F.inline("pieces")
    )


def place(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, sort_key: Column | None = None
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Rows of equal length
    are assigned slots in ``sort_key`` order. Ties, including duplicate rows, are broken arbitrarily
    but remain stable after executor loss. Ranks come from a range-partitioned sort, which avoids
    skew from a frequent length. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. Empty input produces empty output.
    """
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            (F.lit(0) if sort_key is None else sort_key).alias("order"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    indexed_keys = with_global_row_index(
        rows.drop("row"), ["length", "order", "row_id"], "position"
    )
    histogram = dict(sorted(_compute_length_histogram(indexed_keys, capacity).items()))

    # Bin the range join: split each length's ranks into as many stripes as it has slot ranges.
    # Joining on stripe matches a piece to two ranges on average, regardless of the plan size.
    slot_ranges = plan_packing(histogram, capacity)
    range_counts = Counter(slot_range.length for slot_range in slot_ranges)
    stripe_widths = create_small_table(
        pieces.sparkSession,
        "length long, width long, n_shorter long",
        [
            (length, -(-count // range_counts[length]), cumulative_count - count)
            for (length, count), cumulative_count in zip(
                histogram.items(), accumulate(histogram.values())
            )
        ],
    )
    striped_ranges = (
        create_small_table(
            pieces.sparkSession,
            ", ".join(f"{field} long" for field in SlotRange._fields),
            slot_ranges,
        )
        .join(stripe_widths.drop("n_shorter"), "length")
        .withColumn("last_rank", F.expr("first_rank + n_sequences * per_sequence - 1"))
        .selectExpr(
            "*",
            "explode(sequence(first_rank div width, last_rank div width)) AS stripe",
        )
    )
    placements = (
        indexed_keys.join(F.broadcast(stripe_widths), "length")
        .withColumn("rank", F.expr("position - n_shorter"))
        .withColumn("stripe", F.expr("rank div width"))
        .join(F.broadcast(striped_ranges.drop("width")), ["length", "stripe"])
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return rows.join(placements, "row_id").select("row.*", "sequence_id", "offset")


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute the best-fit-decreasing slot ranges for a histogram of piece lengths.

    Sequences with the same layout form a group, which is filled in one step. Each length adds at
    most two groups, and a sequence has fewer than ``sqrt(2 * capacity)`` distinct lengths, so the
    plan has fewer than ``(2 * capacity) ** 1.5`` rows for any corpus.
    """
    slot_ranges, n_opened = [], 0
    # (free space, first sequence, sequence count) per group, in ascending order of free space.
    groups: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(groups, (length,))
            is_new = best_fit == len(groups)
            free_space, first_sequence, group_size = (
                (capacity, n_opened, count) if is_new else groups.pop(best_fit)
            )
            # Once a sequence receives a piece, it remains the best fit while another still fits.
            per_sequence = min(free_space // length, count - rank)
            n_filled = min(group_size, (count - rank) // per_sequence)
            slot_ranges.append(
                SlotRange(
                    length,
                    rank,
                    first_sequence,
                    n_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if is_new:
                n_opened += n_filled
            elif n_filled < group_size:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, group_size - n_filled),
                )
    return slot_ranges


def fewest_sequences(histogram: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack these pieces.

    For any minimum length, pieces that leave less free space than that need one sequence each, and
    the other pieces of at least that length need at least their total volume. This is the L2 bound
    of Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem" (1990).
    """
    cum_counts = list(
        accumulate(histogram.get(length, 0) for length in range(capacity + 1))
    )
    cum_tokens = list(
        accumulate(length * histogram.get(length, 0) for length in range(capacity + 1))
    )
    bounds = [cum_counts[-1] - cum_counts[capacity // 2]]
    for min_length in range(1, capacity // 2 + 1):
        max_length = capacity - min_length
        volume = cum_tokens[max_length] - cum_tokens[min_length - 1]
        bounds.append(
            cum_counts[-1]
            - cum_counts[max_length]
            + (volume + capacity - 1) // capacity
        )
    return max(bounds)


def summarize_packing(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Return one row of packing statistics for :func:`place`, computed from piece lengths alone.

    The columns are ``n_pieces``, ``n_tokens``, ``n_sequences``, the lower bound
    ``fewest_sequences`` and ``n_padding``, the unused capacity. All are 0 for empty input. Pieces
    are neither persisted nor shuffled.
    """
    histogram = _compute_length_histogram(pieces, capacity)
    n_tokens = sum(length * count for length, count in histogram.items())
    range_ends = (
        slot_range.first_sequence + slot_range.n_sequences
        for slot_range in plan_packing(histogram, capacity)
    )
    n_sequences = max(range_ends, default=0)
    lower_bound = fewest_sequences(histogram, capacity)
    row = (
        sum(histogram.values()),
        n_tokens,
        n_sequences,
        lower_bound,
        n_sequences * capacity - n_tokens,
    )
    return create_small_table(pieces.sparkSession, _SUMMARY_SCHEMA, [row])


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``n_tokens``, ``token_ids`` and ``pieces`` (for attention masks)."""
    piece = F.struct("offset", "length", "doc_id", "piece", "token_ids")
    aggregated = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return aggregated.select(
        "sequence_id",
        "n_tokens",
        F.expr(
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def _shuffle_key(seed: int, checksum: Column) -> Column:
    """Build a seeded pseudorandom sort key on which only duplicate pieces tie."""
    key_cols = F.col("doc_id"), F.col("piece"), checksum.alias("checksum")
    return F.struct(F.xxhash64(F.lit(seed), *key_cols).alias("draw"), *key_cols)
