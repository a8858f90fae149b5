"""Detect and collapse exact consecutive repetitions of word sequences in text.

A *run* is a maximal span of words with a smallest *period* q, meaning that words q positions apart
are identical. The words are compressed into a grammar. Every run crosses the boundary between the
two halves of the lowest rule that covers it, so each rule is searched once, around its boundary,
regardless of how often it occurs. Its runs are then shifted to every occurrence and merged into
maximal intervals. Words and n-grams are compared exactly, not by hash.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.llm.arrays import (
    to_list_array,
    to_object_array,
    bounded_slices,
    numbered,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from shelfready.llm.grammar import Grammar
from shelfready.llm.texts import map_texts, split_words

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
_CANDIDATE_BATCH_SIZE = 1 << 18
# A batch's working arrays use about 30 times as much memory as its text.
_BATCH_BYTES = 1 << 19
# Matches a word with its leading whitespace, or trailing whitespace at the end of a text.
_SPACED_WORD = re.compile(r"\s*\S+|\s+", re.ASCII)


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a run: at least ``min_words`` words and ``min_periods`` full periods."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self):
        if self.min_periods < 2:
            raise ValueError("a run has at least two periods")


class Runs(NamedTuple):
    """Word intervals and their periods, as parallel arrays."""

    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray


def collapse_runs(
    docs: DataFrame,
    repetition: RepetitionConfig = RepetitionConfig(),
    keep_layout: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``text`` with repetitions removed.

    Runs have ``start``, ``length`` and ``period``, measured in words, and are sorted by start and
    period. They may overlap and nest. A word is removed if it lies in any run past that run's first
    period, and the remaining words are joined by single spaces. Null or blank text produces no runs
    and an empty string. Duplicate rows are preserved, and empty input produces empty output. No
    shuffle is required.

    With ``keep_layout``, only the whitespace before a removed word is dropped with it. This
    preserves line breaks and indentation, and leaves text without runs, even blank text, unchanged.
    """
    collapse_batch = partial(
        _collapse_batch, repetition=repetition, keep_layout=keep_layout
    )
    return map_texts(docs, collapse_batch, _RESULT_SCHEMA, batch_bytes=_BATCH_BYTES)


def strongest(runs_col: str = "runs") -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none."""
    return F.expr(f"""aggregate({runs_col}, get({runs_col}, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))""")


def summarize_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return each row's run count, most repeated run, and digests of its runs and collapsed text."""
    run_line_expr = "concat_ws(',', run.start, run.length, run.period) || chr(10)"
    return (
        collapse_runs(docs, repetition)
        .withColumn("best", strongest())
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length div best.period AS exponent_milli",
            f"sha2(array_join(transform(runs, run -> {run_line_expr}), ''), 256) AS runs_sha256",
            "sha2(text, 256) AS collapsed_sha256",
        )
    )


def find_runs(
    words: np.ndarray, word_counts: np.ndarray, repetition: RepetitionConfig
) -> Runs:
    """Find runs in the concatenated word ids of several texts, sorted by start and period.

    ``word_counts`` gives the length of each text. Texts must not share word ids.
    """
    grammar = Grammar(words, word_counts)
    symbols, starts = grammar.occurrences(repetition.min_words)
    order = np.argsort(symbols)
    rules, first_indices, n_occurrences = np.unique(
        symbols[order], return_index=True, return_counts=True
    )
    starts = starts[order]

    span_starts = starts[first_indices]
    boundaries = span_starts + grammar.lengths[grammar.lefts[rules]]
    span_stops = span_starts + grammar.lengths[rules]
    span_ids, rule_runs = _find_crossing_runs(
        words, span_starts, boundaries, span_stops, repetition
    )

    run_ids = np.repeat(np.arange(len(span_ids)), n_occurrences[span_ids])
    shifts = (
        starts[concat_ranges(first_indices[span_ids], n_occurrences[span_ids])]
        - span_starts[span_ids[run_ids]]
    )
    shifted_runs = (
        rule_runs.starts[run_ids] + shifts,
        rule_runs.stops[run_ids] + shifts,
        rule_runs.periods[run_ids],
    )
    return _merge_runs(Runs(*shifted_runs), len(words))


def _find_crossing_runs(
    words: np.ndarray,
    span_starts: np.ndarray,
    boundaries: np.ndarray,
    span_stops: np.ndarray,
    repetition: RepetitionConfig,
) -> tuple[np.ndarray, Runs]:
    """Find the runs containing the word after each span's boundary, clipped to that span.

    Returns each run's span index, and the runs. The boundary word must recur one period earlier or
    later, which leaves few candidate periods to test.
    """
    ngram_index = _PrefixDoublingIndex(words)
    word_positions = np.sort(words << 32 | np.arange(len(words)))
    max_period = (span_stops - span_starts) // repetition.min_periods
    window = np.maximum(span_starts, boundaries - max_period), np.minimum(
        span_stops, boundaries + max_period + 1
    )
    lower, upper = (
        np.searchsorted(word_positions, words[boundaries] << 32 | bound)
        for bound in window
    )
    results = [np.empty((4, 0), np.int64)]
    for batch in bounded_slices(upper - lower, _CANDIDATE_BATCH_SIZE):
        counts = upper[batch] - lower[batch]
        span_ids = np.repeat(np.arange(batch.start, batch.stop), counts)
        occurrences = word_positions[concat_ranges(lower[batch], counts)] & 0xFFFFFFFF
        not_boundary = occurrences != boundaries[span_ids]
        span_ids = span_ids[not_boundary]
        occurrences = occurrences[not_boundary]
        left = np.minimum(occurrences, boundaries[span_ids])
        right = np.maximum(occurrences, boundaries[span_ids])
        starts = left - ngram_index.agreement(
            left, right, left - span_starts[span_ids], backwards=True
        )
        stops = right + ngram_index.agreement(left, right, span_stops[span_ids] - right)
        periods = right - left
        min_lengths = np.maximum(repetition.min_words, repetition.min_periods * periods)
        results.append(
            np.stack([span_ids, starts, stops, periods])[
                :, stops - starts >= min_lengths
            ]
        )

    # Multiples of a period produce the same interval, so deduplicate and keep the smallest period.
    results = np.concatenate(results, axis=1)
    results = results[:, np.lexsort(results[::-1])]
    span_ids, *intervals = results[:, run_start_mask(*results[:3])]
    return span_ids, Runs(*intervals)


class _PrefixDoublingIndex:
    """Assigns ids to n-grams of 1, 2, 4, ... words, so that identical n-grams share an id."""

    def __init__(self, words: np.ndarray):
        self._levels = []
        positions = np.arange(len(words))
        ngram_ids = words
        while (is_repeated := np.bincount(ngram_ids)[ngram_ids] > 1).any():
            positions = positions[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
            # An n-gram that occurs once or extends past the end gets a unique negative id.
            level = ~np.arange(len(words) + 1, dtype=np.int32)
            level[positions] = ngram_ids
            next_ids = level.take(positions + (1 << len(self._levels)), mode="clip")
            self._levels.append(level)
            positions = positions[next_ids >= 0]
            ngram_ids = (ngram_ids << 32 | next_ids)[next_ids >= 0]
            ngram_ids = numbered(ngram_ids)

    def agreement(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension of each position pair, capped at ``limits`` words.

        With ``backwards``, compare the words before the positions instead.
        """
        lengths = np.zeros(len(left), np.int64)
        for power, level in reversed(list(enumerate(self._levels))):
            extended_lengths = lengths + (1 << power)
            shift = -extended_lengths if backwards else lengths
            is_match = level.take(left + shift, mode="clip") == level.take(
                right + shift, mode="clip"
            )
            lengths = np.where(
                is_match & (extended_lengths <= limits), extended_lengths, lengths
            )
        return lengths


def _merge_runs(runs: Runs, n_words: int) -> Runs:
    """Merge intervals that have the same period and overlap by at least one period."""
    starts, stops, periods = (
        values[np.lexsort([runs.starts, runs.periods])] for values in runs
    )
    # Offset each period into a disjoint range so one running maximum works for all periods.
    offsets = periods * (n_words + 1)
    running_max = np.maximum.accumulate(offsets + stops)
    is_new_run = np.ones(len(starts), bool)
    is_new_run[1:] = (offsets + starts + periods)[1:] > running_max[:-1]
    merged = Runs(
        starts[is_new_run],
        (running_max - offsets)[np.roll(is_new_run, -1)],
        periods[is_new_run],
    )
    order = np.lexsort([merged.periods, merged.starts])
    return Runs(*(values[order] for values in merged))


def _collapse_batch(
    texts: pa.StringArray, repetition: RepetitionConfig, keep_layout: bool
) -> list[pa.Array | np.ndarray]:
    words = split_words(texts)
    word_counts = words.counts()
    n_words = len(words.codes)
    starts, stops, periods = find_runs(
        numbered(words.rows << 32 | words.codes), word_counts, repetition
    )

    row_indices = words.rows[starts]
    fields = (
        starts - lengths_to_offsets(word_counts)[row_indices],
        stops - starts,
        periods,
    )
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    start_counts, stop_counts = (
        np.bincount(positions, minlength=n_words + 1)
        for positions in (starts + periods, stops)
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    if keep_layout:
        collapsed = pa.array(
            map(
                _filter_words,
                to_object_array(texts),
                np.split(keep_mask, np.cumsum(word_counts)),
            )
        )
    else:
        n_kept = np.bincount(words.rows[keep_mask], minlength=len(texts))
        collapsed = pc.binary_join(
            to_list_array(words.vocabulary.take(words.codes[keep_mask]), n_kept), " "
        )
    return [
        word_counts,
        to_list_array(runs, np.bincount(row_indices, minlength=len(texts))),
        collapsed,
    ]


def _filter_words(text: str, kept: np.ndarray) -> str:
    return (
        text
        if kept.all()
        else "".join(compress(_SPACED_WORD.findall(text), [*kept, True]))
    )
