"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_object_array(values: pa.Array) -> np.ndarray:
    """Strings or byte strings as Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string or byte string."""
    hashes = map(xxhash.xxh3_64_intdigest, to_object_array(strings.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(strings))


def numbered(values: np.ndarray | pa.Array) -> np.ndarray:
    """The same number for equal values, counting from 0 in order of their first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """The place of each value, from 0, in its run of equal values."""
    firsts = np.flatnonzero(run_start_mask(values))
    return np.arange(len(values)) - np.repeat(
        firsts, np.diff(firsts, append=len(values))
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most; a larger item stands alone."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
