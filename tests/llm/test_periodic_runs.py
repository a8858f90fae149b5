import hashlib
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfready.llm import jobs, periodic_runs
from shelfready.llm.grammar import Grammar
from shelfready.llm.periodic_runs import RepetitionConfig, find_runs
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_text, stored, split_words
from tests.support import bag

# Generates sequences with nested repeats over a small alphabet.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 3), max_size=6),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 5)), max_size=3).map(
        lambda parts: [word for part, n_repeats in parts for word in part * n_repeats][
            :600
        ]
    ),
    max_leaves=8,
)


def brute_force_runs(words, repetition=RepetitionConfig()):
    """Return (start, length, period) for each run by checking every period at every position."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(ids) // repetition.min_periods + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long = lengths >= max(repetition.min_words, repetition.min_periods * period)
        for interval in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(interval, period)
    runs = [(*interval, period) for interval, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def build_expected_report_row(doc_id, words):
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join(f"{','.join(map(str, run))}\n" for run in runs), remove_repeats(
        words, runs
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return doc_id, len(runs), *top_run_stats, *digests


def detect_runs(words, repetition):
    runs = find_runs(np.array(words, np.int64), np.array([len(words)]), repetition)
    return [(start, stop - start, period) for start, stop, period in zip(*runs)]


def expand_symbol(grammar, symbol, min_expandable):
    if symbol < min_expandable:
        return [symbol]
    children = grammar.lefts[symbol], grammar.rights[symbol]
    return [
        leaf
        for child in children
        for leaf in expand_symbol(grammar, child, min_expandable)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(NESTED_REPEATS_STRATEGY, max_size=3))
def test_grammar_round_trips_sequences_and_leaves_no_repeated_pairs(sequences):
    sequences = [[4 * n + word for word in words] for n, words in enumerate(sequences)]
    sizes = np.array([len(words) for words in sequences], np.int64)
    grammar = Grammar(np.array(sum(sequences, []), np.int64), sizes)
    expanded = [
        expand_symbol(grammar, root, grammar.n_terminals) for root in grammar.roots
    ]
    assert expanded == [words for words in sequences if words]
    for root in grammar.roots:
        first_seen = {}
        for position, pair in enumerate(
            pairwise(expand_symbol(grammar, root, grammar.n_repeated))
        ):
            assert position - first_seen.setdefault(pair, position) < 2


def test_long_repetition_compresses_to_few_rules():
    grammar = Grammar(np.tile(np.arange(7), 50_000), np.array([350_000]))
    assert len(set(grammar.occurrences(2)[0])) < 50


@settings(max_examples=1000, deadline=None)
@given(
    NESTED_REPEATS_STRATEGY,
    st.builds(RepetitionConfig, st.sampled_from([0, 2, 7, 24]), st.integers(2, 4)),
)
def test_runs_match_brute_force(words, repetition):
    assert detect_runs(words, repetition) == brute_force_runs(words, repetition)


@pytest.mark.parametrize("repetition", [RepetitionConfig(), RepetitionConfig(2, 2)])
def test_runs_match_brute_force_with_many_near_repeats(repetition):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 4000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [n.bit_count() % 2 for n in range(8192)]
    growing_runs = [word for n in range(90) for word in [*[0] * n, 1]]
    prefixes = [word for n in range(90) for word in range(n)]
    for words in (fibonacci, thue_morse, growing_runs, prefixes):
        assert detect_runs(words, repetition) == brute_force_runs(words, repetition)


def test_collapse_job_matches_brute_force(spark, sample_dir):
    expected = Counter()
    for row in stored(sample_dir, "documents"):
        runs = brute_force_runs(words := split_words(row["text"]))
        expected[
            row["doc_id"], len(words), tuple(runs), remove_repeats(words, runs)
        ] += 1
    assert any(runs for _, _, runs, _ in expected)
    assert bag(jobs.collapsed_repetitions(spark, sample_dir)) == expected


def test_summary_handles_edge_case_rows_ties_and_adjacent_documents(spark):
    texts = [
        "a " * 23,
        "a " * 23,
        "a\n" * 24,
        "a A " * 12,
        f"{'x y ' * 15} stop {'u v w ' * 15}",
        f"{'la ' * 30} end\t" * 4,
        f"{generate_text(1, 9)} " * 2 + generate_text(1, 8),
        f"{generate_text(1, 9)} " * 3,
    ]
    rows = [
        *(row for row in EDGE_CASE_ROWS if len(row[1] or "") < 50_000),
        *enumerate(texts, start=50),
    ]
    result_df = periodic_runs.summarize_runs(corpus(spark, rows, n_partitions=1))
    assert bag(result_df) == Counter(
        build_expected_report_row(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert bag(result_df.where("doc_id = 54"), "n_runs", "start", "period") == {
        (2, 0, 2): 1
    }


def test_keep_layout_preserves_whitespace(spark):
    expected_by_input = {
        "Title\n\n"
        + "\tbuy it now\n" * 9
        + "\nThe end.\n": "Title\n\n\tbuy it now\n\nThe end.\n",
        "  " + "né\xa0e " * 30: "  né\xa0e ",
        "a  b\r\n a  b\r\n": "a  b\r\n a  b\r\n",
        " \n": " \n",
        None: "",
    }
    result_df = periodic_runs.collapse_runs(
        corpus(spark, list(enumerate(expected_by_input))), keep_layout=True
    )
    assert bag(result_df, "doc_id", "text") == Counter(
        enumerate(expected_by_input.values())
    )


def test_keep_layout_drops_same_words_and_preserves_texts_without_runs(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    for row in jobs.collapsed_repetitions(
        spark, sample_dir, keep_layout=True
    ).collect():
        text = texts.pop(row.doc_id)
        assert " ".join(split_words(row.text)) == remove_repeats(
            split_words(text), row.runs
        )
        assert (row.text == text) == (not row.runs)
    assert not texts


def test_collapses_runs_in_very_long_texts(spark):
    passage = generate_text(2, 50_000)
    rows = [(1, "ha " * 400_000), (2, f"first {passage} {passage} {passage} last")]
    assert bag(periodic_runs.collapse_runs(corpus(spark, rows))) == {
        (1, 400_000, ((0, 400_000, 1),), "ha"): 1,
        (2, 150_002, ((1, 150_000, 50_000),), f"first {passage} last"): 1,
    }


def test_empty_table_produces_no_rows(spark, empty_dir):
    assert jobs.collapsed_repetitions(spark, empty_dir).collect() == []


def test_config_rejects_min_periods_of_one():
    with pytest.raises(ValueError):
        RepetitionConfig(min_periods=1)
