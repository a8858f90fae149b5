"""A compressed set of offsets with rank and select queries, modeled on Roaring bitmaps.

Offsets are split into chunks of 65,536. Each non-empty chunk uses the smallest of three container
types, and the set stores the cumulative cardinality before each container. A query locates its
container and then delegates to it. All queries are vectorized over arrays.
"""

from collections.abc import Iterator

import numpy as np

from shelfready.llm.arrays import lengths_to_offsets

CHUNK_SIZE = 1 << 16

_WORD_BITS = 64


class ArrayContainer:
    """A sorted uint16 array for sparse chunks, such as line start offsets."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)
        self.cardinality = len(self._members)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """One bit per offset for dense chunks with short runs, such as Greek character offsets."""

    def __init__(self, mask: np.ndarray):
        padded = np.pad(mask, (0, CHUNK_SIZE - len(mask)))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self.cardinality = int(self._members_before()[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        word_indices, bit_indices = np.divmod(offsets, _WORD_BITS)
        low_mask = (np.uint64(1) << bit_indices.astype(np.uint64)) - np.uint64(1)
        return self._members_before()[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_indices, local_ranks = _locate_ranks(self._members_before(), ranks)
        bits = np.unpackbits(
            self._words[word_indices].view(np.uint8), bitorder="little"
        )
        cumulative_counts = bits.reshape(-1, _WORD_BITS).cumsum(axis=1, dtype=np.uint8)
        return word_indices * _WORD_BITS + np.argmax(
            cumulative_counts > local_ranks[:, None], axis=1
        )

    def _members_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))


class RunContainer:
    """Run endpoints for chunks with long runs, such as ASCII character offsets."""

    def __init__(self, mask: np.ndarray):
        boundaries = np.flatnonzero(_run_boundary_mask(mask))
        self._firsts = boundaries[::2].astype(np.uint16)
        self._lasts = np.uint16(boundaries[1::2] - 1)
        self.cardinality = int(self._members_before()[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run_indices = np.searchsorted(self._lasts, offsets)
        local_offsets = offsets - np.append(self._firsts, CHUNK_SIZE)[run_indices]
        return self._members_before()[run_indices] + np.maximum(local_offsets, 0)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_indices, local_ranks = _locate_ranks(self._members_before(), ranks)
        return self._firsts[run_indices] + local_ranks

    def _members_before(self) -> np.ndarray:
        return lengths_to_offsets(self._lasts.astype(np.int64) - self._firsts + 1)


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """A compressed set of the offsets at which a boolean mask is true."""

    def __init__(self, mask: np.ndarray):
        chunks = {
            base: mask[base : base + CHUNK_SIZE]
            for base in range(0, len(mask), CHUNK_SIZE)
        }
        self._bases = np.array(
            [base for base, chunk in chunks.items() if chunk.any()], np.int64
        )
        self.containers = [
            _build_smallest_container(chunks[base]) for base in self._bases
        ]
        self._members_before = lengths_to_offsets(
            [container.cardinality for container in self.containers]
        )

    def __len__(self) -> int:
        return int(self._members_before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        container_indices = np.searchsorted(self._bases + CHUNK_SIZE, offsets, "right")
        ranks = self._members_before[container_indices]
        for base, container, query_mask in self._asked(container_indices):
            ranks[query_mask] += container.rank(
                np.maximum(offsets[query_mask] - base, 0)
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        if np.any((ranks < 0) | (ranks >= len(self))):
            raise IndexError(f"a rank is not among those of {len(self)} members")
        container_indices, local_ranks = _locate_ranks(self._members_before, ranks)
        offsets = np.empty(len(ranks), np.int64)
        for base, container, query_mask in self._asked(container_indices):
            offsets[query_mask] = base + container.select(local_ranks[query_mask])
        return offsets

    def _asked(
        self, container_indices: np.ndarray
    ) -> Iterator[tuple[int, Container, np.ndarray]]:
        for index in np.unique(
            container_indices[container_indices < len(self.containers)]
        ):
            yield self._bases[index], self.containers[index], container_indices == index


def _build_smallest_container(mask: np.ndarray) -> Container:
    n_bytes = {
        ArrayContainer: 2 * np.count_nonzero(mask),
        BitmapContainer: CHUNK_SIZE // 8,
        RunContainer: 2 * np.count_nonzero(_run_boundary_mask(mask)),
    }
    return min(n_bytes, key=n_bytes.get)(mask)


def _run_boundary_mask(mask: np.ndarray) -> np.ndarray:
    return np.diff(mask, prepend=False, append=False)


def _locate_ranks(
    cumulative_counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rank's segment index and local rank, given cumulative cardinalities."""
    segment_indices = np.searchsorted(cumulative_counts, ranks, "right") - 1
    return segment_indices, ranks - cumulative_counts[segment_indices]
