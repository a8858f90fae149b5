"""Shingle sets, SuperMinHash signatures and exact Jaccard similarity for a batch of texts.

Signatures follow Otmar Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard
Similarity Estimation" (2017).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfready.llm.arrays import (
    to_list_array,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shelfready.llm.texts import split_words

# Capped so that each slot index in a permutation fits in one byte.
MAX_SLOTS = 256
_EMPTY_SLOT = np.iinfo(np.uint64).max
# Shingles in more sets than this are counted by matrix multiplication, _CHUNK_SIZE at a time.
_RARE_SHINGLE_FACTOR = 16
_CHUNK_SIZE = 2048
# Minimum bits per shingle in a parity bitmap, about a twelfth of the size of the source text.
_PARITY_BITS = 4
_WORDS_PER_BATCH = 1 << 20


class ShingleSets(NamedTuple):
    """Concatenated sets: 64-bit hashes in ``values``, with each hash's set index in ``rows``."""

    values: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.StringArray, width: int) -> ShingleSets:
    """Return the sorted, distinct hashes of each ASCII-lowercased text's ``width``-word shingles.

    A text with fewer words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Zero-pad each text so that short texts still fill one window.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    text_starts = lengths_to_offsets(word_counts + width)[:-1]
    padded[concat_ranges(text_starts, word_counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    windows = padded[: 1 - width or None].copy()
    for shift in range(1, width):
        windows = mix64(windows) + padded[shift : shift + len(windows)]

    n_windows = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = mix64(windows[concat_ranges(text_starts, n_windows)])
    for text_hashes in np.split(hashes, lengths_to_offsets(n_windows)[1:-1]):
        text_hashes.sort()
    rows = np.repeat(np.arange(len(texts)), n_windows)
    distinct_mask = run_start_mask(rows, hashes)
    rows = rows[distinct_mask]
    return ShingleSets(
        hashes[distinct_mask], rows, np.bincount(rows, minlength=len(texts))
    )


def compute_signatures(sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each shingle
    permutes the slots incrementally, and its candidate value for the k-th slot is k plus a random
    fraction. A shingle that is the minimum in one slot is thus less likely to be so in others,
    which lowers the variance. A set stops early once all its slots are filled, because later steps
    cannot produce smaller values.
    """
    signatures = np.full((len(sets.sizes), n_slots), _EMPTY_SLOT)
    # The first step needs no permutation state, and is usually the only one a large set needs.
    slots, values = _permutation_step(sets.values, 0, n_slots)
    np.minimum.at(signatures.ravel(), sets.rows * n_slots + slots, values)
    active_sets = (sets.sizes > 0) & (signatures.max(axis=1) == _EMPTY_SLOT)
    is_active = active_sets[sets.rows]
    shingles = sets.values[is_active]
    rows = sets.rows[is_active]
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(rows))
    starts = np.arange(len(rows)) * n_slots
    permutations[starts + slots[is_active]] = 0

    for rank in range(1, n_slots):
        swap_indices, values = _permutation_step(shingles, rank, n_slots)
        slots = permutations[starts + swap_indices]
        permutations[starts + swap_indices] = permutations[starts + rank]
        np.minimum.at(signatures.ravel(), rows * n_slots + slots, values)

        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            active_sets[active_sets] = has_empty_slot
            is_active = active_sets[rows]
            shingles = shingles[is_active]
            rows = rows[is_active]
            starts = starts[is_active]
    return signatures


def _permutation_step(
    shingles: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's Fisher-Yates swap index and fixed-point value for step ``rank``."""
    random_bits = mix64(shingles + (rank + 1) * 0x9E3779B97F4A7C15 % 2**64)
    swap_indices = rank + ((random_bits & 0xFFFFFF) * (n_slots - rank) >> 24).view(
        np.int64
    )
    return swap_indices, rank << 40 | random_bits >> 24


def choose_lsh_bands(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest bands that meet ``miss_rate`` at ``similarity``."""
    for width in range(16, 0, -1):
        band_miss_prob = 1 - similarity**width
        if band_miss_prob ** (MAX_SLOTS // width) <= miss_rate:
            return (
                math.ceil(math.log(miss_rate, band_miss_prob)) if band_miss_prob else 1
            ), width
    raise ValueError(
        f"{MAX_SLOTS} slots cannot find pairs of similarity {similarity} so reliably"
    )


def compute_band_keys(sets: ShingleSets, n_bands: int, band_width: int) -> np.ndarray:
    """Return an LSH key per set and band, hashed from the band number and its signature slice."""
    bands = compute_signatures(sets, n_bands * band_width).reshape(
        -1, n_bands, band_width
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slot in range(band_width):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def pairwise_jaccard_mask(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Return a matrix marking the pairs in a small batch with Jaccard similarity >= ``threshold``."""
    order = np.argsort(sets.values)
    rows = sets.rows[order]
    shingles = np.cumsum(run_start_mask(sets.values[order]))
    doc_freq = np.bincount(shingles)[shingles]
    intersection = np.zeros((len(sets.sizes),) * 2, np.int64)

    # After sorting, rows that share a shingle are adjacent.
    left = np.flatnonzero((doc_freq > 1) & (doc_freq <= _RARE_SHINGLE_FACTOR))
    distance = 1
    while len(left := left[left + distance < len(rows)]):
        left = left[shingles[left] == shingles[left + distance]]
        np.add.at(intersection, (rows[left], rows[left + distance]), 1)
        distance += 1
    intersection = intersection + intersection.T

    rows = rows[doc_freq > _RARE_SHINGLE_FACTOR]
    columns = np.cumsum(run_start_mask(shingles[doc_freq > _RARE_SHINGLE_FACTOR])) - 1
    for start in range(0, columns.max(initial=-1) + 1, _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros(
            (len(intersection), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)

    np.fill_diagonal(intersection, sets.sizes)
    union = sets.sizes[:, None] + sets.sizes - intersection
    return (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )


def compute_parity_bitmaps(sets: ShingleSets) -> pa.ListArray:
    """Return a bitmap per set in which a bit is 1 if an odd number of shingles hash to it.

    Each bitmap has a power-of-two number of 64-bit words. Shared shingles cancel out, so the
    Hamming distance is a lower bound on the size of two sets' symmetric difference.
    """
    n_words = 1 << np.ceil(np.log2(sets.sizes * _PARITY_BITS / 64 + 1)).astype(np.int64)
    bitmap_words = np.zeros(n_words.sum(), np.int64)
    hashes = sets.values.view(np.int64)
    word_indices = lengths_to_offsets(n_words)[sets.rows] + (
        hashes >> 6 & n_words[sets.rows] - 1
    )
    np.bitwise_xor.at(bitmap_words, word_indices, 1 << (hashes & 63))
    return to_list_array(bitmap_words, n_words)


def passes_parity_filter(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Mark pairs that could reach ``threshold`` given ``size`` and ``parity``; no false negatives."""
    left_sizes = left["size"].to_numpy()[:, None]
    right_sizes = right["size"].to_numpy()
    min_difference = np.abs(left_sizes - right_sizes)
    for (rows, left_bitmaps), (columns, right_bitmaps) in product(
        _group_by_bitmap_width(left), _group_by_bitmap_width(right)
    ):
        # XOR-folding a wider bitmap is equivalent to computing it at the narrower width.
        width, cells = min(left_bitmaps.shape[1], right_bitmaps.shape[1]), np.ix_(
            rows, columns
        )
        a, b = (
            np.bitwise_xor.reduce(x.reshape(len(x), -1, width), 1)
            for x in (left_bitmaps, right_bitmaps)
        )
        step = max(1, _WORDS_PER_BATCH // (len(a) * len(b)))
        hamming_distance = sum(
            np.bitwise_count(a[:, None, i : i + step] ^ b[:, i : i + step]).sum(
                2, np.int64
            )
            for i in range(0, width, step)
        )
        min_difference[cells] = np.maximum(min_difference[cells], hamming_distance)
    max_ratio = (1 - threshold) / (1 + threshold)
    return (
        min_difference * max_ratio.denominator
        <= (left_sizes + right_sizes) * max_ratio.numerator
    )


def _group_by_bitmap_width(sets: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    widths = pc.list_value_length(sets["parity"]).to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bitmap_words = pc.list_flatten(sets["parity"].take(rows)).to_numpy()
        yield rows, bitmap_words.view(np.uint64).reshape(-1, width)
