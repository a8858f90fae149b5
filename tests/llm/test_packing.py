import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfready.llm import jobs, packing
from shelfready.llm.text_encoder import TextEncoder
from tests.llm.support import EDGE_CASE_ROWS, corpus, stored
from tests.support import bag, count_rows_per_task


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER)


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i
            for i, seq_length in enumerate(seq_lengths)
            if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[max(candidates, key=seq_lengths.__getitem__)] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def brute_force_min_sequences(lengths, capacity, seq_lengths=()):
    """Return the number of sequences in an optimal packing."""
    if not lengths:
        return len(seq_lengths)
    return min(
        brute_force_min_sequences(
            lengths[1:], capacity, (*seq_lengths[:i], new_length, *seq_lengths[i + 1 :])
        )
        for i, seq_length in enumerate((*seq_lengths, 0))
        if (new_length := seq_length + lengths[0]) <= capacity
    )


def get_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting that sequence ids and chunks are contiguous."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, np.array(
                ids[start : start + capacity], "<u4"
            )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)), st.integers(40, 90))
def test_plan_matches_reference_best_fit(histogram, capacity):
    placements, ranks = [], defaultdict(list)
    for slots in packing.plan_packing(histogram, capacity):
        for i in range(slots.n_sequences * slots.per_sequence):
            sequence_idx, slot_idx = divmod(i, slots.per_sequence)
            offset = slots.offset + slot_idx * slots.length
            placements.append(
                (slots.first_sequence + sequence_idx, offset, slots.length)
            )
            ranks[slots.length].append(slots.first_rank + i)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert get_sequence_lengths(placements) == reference_best_fit(
        Counter(histogram).elements(), capacity
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=8), st.integers(0, 12))
def test_lower_bound_never_exceeds_optimal_packing(lengths, extra_capacity):
    capacity = max(lengths, default=1) + extra_capacity
    lower_bound = packing.fewest_sequences(Counter(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= brute_force_min_sequences(lengths, capacity)
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert packing.fewest_sequences({7: 10, 4: 10}, 10) == 14


def test_plan_for_trillions_of_chunks_is_compact_with_little_padding():
    histogram = {length: 10**12 // (length + 100) for length in range(1, 2049)}
    plan = packing.plan_packing(histogram, 2048)
    n_sequences = max(slots.first_sequence + slots.n_sequences for slots in plan)
    assert len(plan) < 10_000
    assert n_sequences * 2048 < 1.0001 * sum(
        length * n for length, n in histogram.items()
    )


def test_report_lists_each_chunk_once_and_matches_best_fit(
    spark, sample_dir, tokenizer_path
):
    docs = [(row["doc_id"], row["text"]) for row in stored(sample_dir, "documents")]
    expected = [
        (*chunk_key, len(ids), zlib.crc32(ids))
        for *chunk_key, ids in reference_chunks(docs, tokenizer_path, 2048)
    ]
    rows = jobs.packing_report(spark, sample_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_sequence_lengths(placements) == reference_best_fit(
        [row.length for row in rows], 2048
    )

    n_tokens = sum(row.length for row in rows)
    n_sequences = len(get_sequence_lengths(placements))
    summary = jobs.packing_summary(spark, sample_dir).first()
    assert summary[:3] == (len(rows), n_tokens, n_sequences)
    assert summary.n_padding == 2048 * n_sequences - n_tokens
    assert summary.fewest_sequences <= n_sequences <= summary.fewest_sequences + 1


def test_edge_case_rows_round_trip_through_packing(
    spark, tokenizer_path, many_partitions
):
    # Including the EOS token, these are just under, exactly at and just over the chunk size.
    rows = [*EDGE_CASE_ROWS, *((100 + n, "a " * n) for n in (126, 127, 128))]
    packed = packing.pack(
        corpus(spark, rows), TextEncoder(tokenizer_path), 0, 128
    ).collect()
    actual = Counter(
        (
            doc_id,
            chunk_idx,
            bytes(sequence.token_ids[4 * offset : 4 * (offset + length)]),
        )
        for sequence in packed
        for offset, length, doc_id, chunk_idx in sequence.pieces
    )
    chunks = reference_chunks(rows, tokenizer_path, 128)
    assert actual == Counter(
        (doc_id, chunk_idx, ids.tobytes()) for doc_id, chunk_idx, _, ids in chunks
    )
    assert all(
        len(sequence.token_ids) == 4 * sequence.n_tokens <= 512 for sequence in packed
    )


def test_packing_depends_on_seed_but_not_on_partitioning(
    spark, tokenizer_path, settings
):
    rows = [(n if n % 10 else None, f"{n % 7} " * (n % 9)) for n in range(600)] + [
        (3, "same")
    ] * 5
    docs = corpus(spark, rows)
    encoder = TextEncoder(tokenizer_path)
    packed = sorted(packing.pack(docs.coalesce(1), encoder, 0, 32).collect())
    reseeded = sorted(packing.pack(docs, encoder, 0, 32, seed=1).collect())
    assert [row.n_tokens for row in reseeded] == [row.n_tokens for row in packed]
    assert (
        sum(left == right for left, right in zip(packed, reseeded)) < len(packed) / 10
    )

    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "11"}
    )
    repartitioned_df = corpus(spark, rows[::-1]).repartition(5)
    assert sorted(packing.pack(repartitioned_df, encoder, 0, 32).collect()) == packed
    placements = bag(
        packing.layout(repartitioned_df, encoder, 0, 32),
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
    )
    assert placements == Counter(
        (row.sequence_id, offset, doc_id, chunk_idx)
        for row in packed
        for offset, _, doc_id, chunk_idx in row.pieces
    )


def test_identical_rows_with_skewed_length_are_spread_across_partitions(
    spark, many_partitions
):
    lengths_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 7, id % 50 + 1) AS length"
    )
    conflicting_columns = ("row", "row_id", "rank", "salt", "offset", "sequence_id")
    placed_df = packing.place(
        lengths_df.withColumns({name: F.lit("own") for name in conflicting_columns}), 64
    )
    assert max(count_rows_per_task(placed_df)) < 10_000
    seq_lengths = get_sequence_lengths(
        bag(placed_df, "sequence_id", "offset", "length").elements()
    )
    assert (
        max(seq_lengths) <= 64
        and sum(seq_lengths) == lengths_df.agg(F.sum("length")).first()[0]
    )
    assert bag(placed_df, *conflicting_columns[:4]) == {("own",) * 4: 60_000}


@pytest.mark.parametrize("length", [None, 0, 65])
def test_place_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        packing.place(corpus(spark, [(5,), (length,)], "length long"), 64)


def test_empty_table_produces_no_sequences(spark, empty_dir):
    assert jobs.packed_sequences(spark, empty_dir).collect() == []
    assert jobs.packing_summary(spark, empty_dir).collect() == [(0, 0, 0, 0, 0)]
