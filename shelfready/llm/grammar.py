"""Re-Pair grammar compression for a batch of sequences.

Symbol pairs are replaced in descending order of frequency until no pair repeats. To allow
vectorization, pairs are counted once per pass instead of after every replacement. A repeated
substring therefore shrinks by a constant factor per pass, which keeps the grammar shallow.
"""

import numpy as np

from shelfready.llm.arrays import numbered, lengths_to_offsets, positions_in_runs

# Multiplicative hash constant. It is odd, so the hash is a bijection on 32-bit integers.
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B1


class Grammar:
    """A grammar of binary rules, with one root symbol per non-empty sequence.

    A symbol is an index into ``lefts``, ``rights`` and ``lengths`` (the number of terminals it
    expands to). The first ``n_terminals`` symbols have no rule. Symbols below ``n_repeated`` come
    from Re-Pair; the rest combine each sequence's remaining symbols into a balanced tree.
    """

    def __init__(self, terminals: np.ndarray, sequence_lengths: np.ndarray):
        """Build the grammar from concatenated sequences, which must not share any terminal."""
        self.n_terminals = self._n_symbols = int(terminals.max(initial=-1)) + 1
        capacity = self.n_terminals + len(terminals)
        self.lefts = np.full(capacity, -1, np.int32)
        self.rights = np.full(capacity, -1, np.int32)
        self.lengths = np.ones(capacity, np.int32)
        # The symbol starting at each position, or -1 for positions inside a symbol.
        self._symbol_at = terminals.astype(np.int64)
        self._replace_repeated_pairs()
        self.n_repeated = self._n_symbols
        self._bind(
            np.repeat(
                np.arange(len(sequence_lengths), dtype=np.int32), sequence_lengths
            )
        )
        self.root_starts = lengths_to_offsets(sequence_lengths)[:-1][
            sequence_lengths > 0
        ]
        self.roots = self._symbol_at[self.root_starts]

    def occurrences(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and start of each rule occurrence of at least ``min_length`` terminals."""
        symbols, starts = self.roots, self.root_starts
        levels = [(symbols[:0], starts[:0])]
        while (is_long := self.lengths[symbols] >= max(min_length, 2)).any():
            symbols = symbols[is_long]
            starts = starts[is_long]
            levels.append((symbols, starts))
            starts = np.concatenate(
                [starts, starts + self.lengths[self.lefts[symbols]]]
            )
            symbols = np.concatenate([self.lefts[symbols], self.rights[symbols]])
        return tuple(map(np.concatenate, zip(*levels)))

    def _replace_repeated_pairs(self) -> None:
        starts = np.arange(len(self._symbol_at))
        while len(starts) > 1:
            symbols = self._symbol_at[starts]
            is_adjacent = starts[:-1] + self.lengths[symbols[:-1]] == starts[1:]
            pair_ids = numbered(
                np.where(is_adjacent, symbols[:-1] << 32 | symbols[1:], -starts[1:])
            )
            selected = np.flatnonzero(_select_pairs_to_replace(pair_ids))
            if not len(selected):
                return
            _, first_idx, rule_idx = np.unique(
                pair_ids[selected], return_index=True, return_inverse=True
            )
            new_symbols = self._add_rules(
                symbols[selected[first_idx]], symbols[selected[first_idx] + 1]
            )
            self._symbol_at[starts[selected]], self._symbol_at[starts[selected + 1]] = (
                new_symbols[rule_idx],
                -1,
            )
            # A symbol between two unique pairs can never be part of a repeated pair.
            is_repeated = np.pad(np.bincount(pair_ids)[pair_ids] > 1, 1)
            starts = starts[
                (is_repeated[:-1] | is_repeated[1:]) & (self._symbol_at[starts] >= 0)
            ]

    def _bind(self, sequence_ids: np.ndarray) -> None:
        starts = np.flatnonzero(self._symbol_at >= 0)
        while (
            is_right_child := positions_in_runs(sequence_ids[starts]) & 1 == 1
        ).any():
            left_starts = starts[:-1][is_right_child[1:]]
            right_starts = starts[is_right_child]
            children = self._symbol_at[left_starts], self._symbol_at[right_starts]
            self._symbol_at[left_starts] = self._add_rules(*children)
            starts = starts[~is_right_child]

    def _add_rules(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        new_rules = slice(self._n_symbols, self._n_symbols + len(lefts))
        self.lefts[new_rules], self.rights[new_rules] = lefts, rights
        self.lengths[new_rules] = self.lengths[lefts] + self.lengths[rights]
        self._n_symbols = new_rules.stop
        return np.arange(new_rules.start, new_rules.stop)


def _select_pairs_to_replace(pair_ids: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping pairs in which each selected pair ID occurs at least twice."""
    # Skip overlapping occurrences: in "a a a a" the pair counts twice, not three times.
    is_counted = positions_in_runs(pair_ids) & 1 == 0
    counts = np.bincount(pair_ids[is_counted])[pair_ids]
    priority = np.where(
        is_counted & (counts > 1),
        counts << 32 | pair_ids * _GOLDEN_RATIO_MULTIPLIER & 0xFFFFFFFF,
        0,
    )
    priority = np.pad(priority, 1)
    is_selected = np.zeros(len(pair_ids), bool)
    pending = np.flatnonzero(priority)
    while len(pending):
        neighbour_priority = np.maximum(priority[pending - 1], priority[pending + 1])
        local_maxima = pending[priority[pending] > neighbour_priority]
        is_selected[local_maxima - 1] = True
        priority[local_maxima - 1] = priority[local_maxima] = priority[
            local_maxima + 1
        ] = 0
        pending = pending[priority[pending] > 0]
    return is_selected & (
        np.bincount(pair_ids[is_selected], minlength=len(pair_ids))[pair_ids] > 1
    )
