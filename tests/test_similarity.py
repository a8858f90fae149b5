"""Tests for the Jaccard similarity join against a brute-force comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfready.operators.similarity import find_similar_pairs
from shelfready.sources.tables import create_small_table
from tests.support import bag, plain


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("0.7", "2/3", "1/2", "1")]
)
def test_matches_brute_force_across_token_set_sizes(spark, threshold):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(90)]
    originals = [
        rng.sample(vocabulary, size) for size in [*range(13), 19, 20, 24, 28, 60] * 2
    ]

    def generate_variants():
        return [
            {word for word in words if rng.random() < 0.88}
            | set(rng.sample(vocabulary, n % 3))
            for n in range(8)
            for words in originals
        ]

    left = generate_variants()
    right = generate_variants()
    expected = {
        plain((m, n, len(a & b) / len(a | b))): 1
        for m, a in enumerate(left)
        for n, b in enumerate(right)
        if a & b and Fraction(len(a & b), len(a | b)) >= threshold
    }
    left_df = create_small_table(
        spark, "a int, words array<string>", enumerate(map(sorted, left))
    )
    right_df = create_small_table(
        spark, "b int, words array<string>", enumerate(map(sorted, right))
    )
    assert (
        bag(find_similar_pairs(left_df, right_df, threshold), "a", "b", "similarity")
        == expected
    )


def test_templated_titles_do_not_cause_all_pairs_comparison(spark):
    # Distinct titles score just below the threshold; checking all pairs takes 10**10 comparisons.
    words = F.expr("array(string(id), 'annual', 'of', 'report', 'the') AS words")
    left_df, right_df = (
        spark.range(100_000).select(F.col("id").alias(name), words) for name in "ab"
    )
    assert find_similar_pairs(left_df, right_df, Fraction(7, 10)).count() == 100_000
