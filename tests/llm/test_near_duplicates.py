"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfready.llm import jobs, near_duplicates
from shelfready.llm.arrays import mix64
from shelfready.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from shelfready.llm.superminhash import (
    choose_lsh_bands,
    passes_parity_filter,
    compute_parity_bitmaps,
    shingle_sets,
    compute_signatures,
    pairwise_jaccard_mask,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    corpus,
    generate_text,
    stored,
    split_words,
)
from tests.support import bag

STRICT_SIMILARITY = SimilarityConfig(3, Fraction(85, 100))


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, config):
    sets = [(doc_id, shingles(text, config.shingle_words)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in sets}
    for (a, set_a), (b, set_b) in combinations(
        [row for row in sets if row[0] is not None], 2
    ):
        overlap = len(set_a & set_b)
        if overlap and overlap >= config.threshold * (
            len(set_a) + len(set_b) - overlap
        ):
            if groups[a] is not groups[b]:
                groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return Counter(
        (n, len(shingle_set), min(groups[n]), n == min(groups[n]))
        for n, shingle_set in sets
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_early_termination_does_not_change_signatures():
    sets = shingle_sets(pa.array([generate_text(n, n) for n in (1, 2, 9, 300)]), 1)
    n_slots = 16
    expected = np.full((4, n_slots), np.iinfo(np.uint64).max)
    for row, shingle in zip(sets.rows, sets.values):
        perm = list(range(n_slots))
        steps = np.arange(1, n_slots + 1, dtype=np.uint64)
        for rank, hash_value in enumerate(
            mix64(shingle + steps * 0x9E3779B97F4A7C15).tolist()
        ):
            swap_index = rank + (hash_value % 2**24 * (n_slots - rank) >> 24)
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            expected[row, perm[rank]] = min(
                expected[row, perm[rank]], rank << 40 | hash_value >> 24
            )
    assert np.array_equal(compute_signatures(sets, n_slots), expected)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    word_lists = [generate_text(n, 40).split() for n in range(600)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:30], words[10:])
    ]
    signatures = compute_signatures(shingle_sets(pa.array(texts), 1), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_meet_target_false_negative_rate(threshold):
    n_bands, band_size = choose_lsh_bands(threshold, 1e-6)
    assert n_bands * band_size <= 256 and (1 - threshold**band_size) ** n_bands <= 1e-6


def test_jaccard_mask_is_exact_for_rare_and_common_shingles():
    texts = [
        apply_random_edits(generate_text(n % 3 // 2, 2500), n * 2, n) for n in range(45)
    ] + ["", "", "a", "a"]
    sets = [shingles(text, 3) for text in texts]
    expected = [[100 * len(a & b) >= 85 * len(a | b) > 0 for b in sets] for a in sets]
    assert (
        pairwise_jaccard_mask(
            shingle_sets(pa.array(texts), 3), STRICT_SIMILARITY.threshold
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_near_duplicate_job_matches_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(data_dir, "documents")]
    assert bag(
        jobs.near_duplicate_groups(spark, data_dir)
    ) == brute_force_near_duplicates(rows, STRICT_SIMILARITY)


def test_small_blocks_handle_edge_cases_chains_and_near_threshold_groups(
    spark, many_partitions
):
    words = generate_text("chain", 400).split()
    passage = generate_text("passage", 70)
    texts = [
        *(" ".join(words[n : n + 100]) for n in range(0, 300, 6)),
        *(
            apply_random_edits(generate_text("cloud", 90), 1 + n % 4, n)
            for n in range(300)
        ),
        *(f"{passage} {generate_text(n, 2 + n % 40)}" for n in range(200)),
        *[generate_text("copy", 30)] * 100,
        # Jaccard similarities of 17/20 (exactly at the threshold) and 16/20 (just below it).
        *(
            generate_text(seed, n)
            for seed, n in [("at", 22), ("at", 19), ("below", 22), ("below", 18)]
        ),
        "ONE\tTWO",
        "ärger",
        "Ärger",
    ]
    ids = random.Random(0).sample(range(100, 10_000), len(texts))
    rows = [*EDGE_CASE_ROWS, *zip(ids, texts), (-5, "another  text"), (None, "one two")]
    small_block_config = SimilarityConfig(
        3, STRICT_SIMILARITY.threshold, block_shingles=40_000
    )
    assert bag(
        find_duplicate_groups(corpus(spark, rows), small_block_config)
    ) == brute_force_near_duplicates(rows, STRICT_SIMILARITY)


def test_verification_cost_is_linear_in_group_size(spark, monkeypatch):
    rows_per_tile = defaultdict(int)
    original_verify = near_duplicates._verified_links

    def verify_spy(tiles, similarity):
        for tile, size in tiles.groupBy("tile").count().collect():
            rows_per_tile[tile] += size
        return original_verify(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    similar_texts = [f"{generate_text('base', 100)} own{n}" for n in range(4000)]
    shared_passage_texts = [
        f"{generate_text('passage', 70)} {generate_text(n // 2, 30)} own{n}"
        for n in range(2000)
    ]
    groups = find_duplicate_groups(
        corpus(spark, enumerate(similar_texts + shared_passage_texts))
    )
    assert groups.where("kept").count() == 1 + len(shared_passage_texts) // 2
    assert sum(rows_per_tile.values()) < 2 * 6000 and max(rows_per_tile.values()) < 400


@pytest.mark.parametrize("threshold", [Fraction(1, 3), STRICT_SIMILARITY.threshold])
def test_parity_filter_prunes_most_pairs_without_false_negatives(threshold):
    texts = [
        apply_random_edits(generate_text(n % 4, 40 + 3 * n), n % 5, n)
        for n in range(150)
    ] + ["a", "a", "b"]
    sets = shingle_sets(pa.array(texts), 3)
    sketches = pa.table({"size": sets.sizes, "parity": compute_parity_bitmaps(sets)})
    is_candidate = passes_parity_filter(sketches, sketches, threshold)
    is_similar = pairwise_jaccard_mask(sets, threshold)
    assert is_candidate[is_similar].all() and is_candidate[~is_similar].mean() < 0.05


def test_text_replication_is_bounded_for_templated_docs_just_below_threshold(
    spark, monkeypatch
):
    def fill_template(seed):
        words = generate_text("letter", 100).split()
        rng = random.Random(seed)
        words[10::15] = (f"value{rng.randrange(30)}" for _ in range(6))
        return " ".join(words)

    def verify_spy(tiles, similarity):
        row_counts.append(tiles.count())
        return original_verify(tiles, similarity)

    row_counts = []
    original_verify = near_duplicates._verified_links
    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    texts = [fill_template(n) for n in range(8000)]
    groups = find_duplicate_groups(corpus(spark, enumerate(texts)), STRICT_SIMILARITY)
    assert sum(row_counts) < 3 * len(texts)

    # Two documents are near-duplicates if at least four of their six template values match.
    ids_by_values = defaultdict(list)
    labels = np.arange(len(texts))
    prev_labels = None
    for n, text in enumerate(texts):
        for values in combinations(enumerate(text.split()[10::15]), 4):
            ids_by_values[values].append(n)
    linked_groups = [ids for ids in ids_by_values.values() if len(ids) > 1]
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        for ids in linked_groups:
            labels[ids] = labels[ids].min()
    assert bag(groups, "doc_id", "component_id") == Counter(enumerate(labels.tolist()))


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (4, ""),
        (5, None),
        (None, text),
    ]
    docs = corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df, "doc_id", "kept") == Counter(
        (n, "kept") for n in (1, 4, 5, None)
    )
