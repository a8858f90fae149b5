"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from shelfready.llm import jobs, joins
from shelfready.llm.mixing import mix, poisson_quantile, compute_sampling_rates
from shelfready.sources.tables import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, corpus
from tests.support import bag, get_final_plan

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 16_000 + ["books"] * 3000 + [None] * 900 + ["spam"] * 100
    return corpus(
        spark, [(n, "ten chars.", name) for n, name in enumerate(sources)], SCHEMA
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    means = 1e-6, 0.3, 1.0, 7.5, 2000.0
    cases = [(p, mean) for p in (1e-9, 0.2, 0.5, 0.93, 0.999999) for mean in means]
    result = create_small_table(spark, "p double, m double", cases).withColumn(
        "k", poisson_quantile(F.col("p"), F.col("m"))
    )
    assert {tuple(row) for row in result.collect()} == {
        (*case, reference_quantile(*case)) for case in cases
    }


def test_copy_count_matches_poisson_quantile_of_row_hash(spark, docs):
    rates = {"web": 0.4, "books": 3.0, None: 1.0}
    expected = Counter()
    hashes_df = docs.selectExpr("doc_id", "source", "xxhash64(5, doc_id, text)")
    for doc_id, source, row_hash in hashes_df.collect():
        mean = rates.get(source, 0)
        residual = (row_hash % 2**64 >> 11) / 2**53
        for k in count():
            if (
                residual := residual - math.exp(-mean) * mean**k / math.factorial(k)
            ) < 0:
                break
            expected[doc_id, k] += 1
    rates_df = create_small_table(spark, "source string, rate double", rates.items())
    assert bag(mix(docs, rates_df, seed=5), "doc_id", "copy") == expected


def test_sampling_rates_scale_source_sizes_to_target_shares(docs):
    rates_df = compute_sampling_rates(
        docs, {"web": 2, "books": 1.5, None: 0.5, "absent": 9}, epochs=1.8
    )
    assert set(bag(rates_df)) == {
        ("web", 160_000, 0.5, 1.125),
        ("books", 30_000, 0.375, 4.5),
        (None, 9000, 0.125, 5),
        ("spam", 1000, 0, 0),
    }
    assert set(bag(compute_sampling_rates(docs, exponent=1), "rate")) == {(1,)}
    assert set(
        bag(compute_sampling_rates(docs, exponent=0, size=F.lit(1)), "share")
    ) == {(0.25,)}
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"web": -1})


def test_mix_produces_target_shares_poisson_counts_and_random_order(docs):
    rows = mix(
        docs, compute_sampling_rates(docs, {"web": 0.4, "books": 0.45, None: 0.15})
    ).collect()
    shares = {
        source: n / 20_000 for source, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"web": 0.4, "books": 0.45, None: 0.15}, abs=0.015)

    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "web").values()
    )
    for k in (1, 2, 3):
        poisson_pmf = math.exp(-0.5) * 0.5**k / math.factorial(k)
        assert copy_histogram[k] / 16_000 == pytest.approx(poisson_pmf, abs=0.012)

    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 12
    assert sum(row.source == "web" for row in rows[:2000]) == pytest.approx(800, abs=90)


def test_mix_depends_on_seed_but_not_on_physical_plan(docs, monkeypatch):
    rates_df = compute_sampling_rates(docs)
    baseline = mix(docs, rates_df).collect()
    assert mix(docs, rates_df, seed=1).collect() != baseline
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = mix(docs.repartition(7), rates_df)
    assert shuffled_df.collect() == baseline and "Broadcast" not in get_final_plan(
        shuffled_df
    )


def test_mix_preserves_columns_of_edge_case_rows(spark):
    rows = [(*row, "a") for row in EDGE_CASE_ROWS[:-5] + EDGE_CASE_ROWS[-4:]] + [
        (99, "", "only empty texts")
    ]
    docs = corpus(spark, rows, SCHEMA).withColumn("copy", F.lit("clashes"))
    mixed_df = mix(docs, compute_sampling_rates(docs, epochs=30))
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    first_copies_df = mixed_df.where("copy = 0").drop("copy", "shuffle_key")
    assert bag(first_copies_df) == bag(docs.where("source = 'a'").drop("copy"))


def test_source_mixture_job_approximately_preserves_corpus_size(
    spark, sample_dir, empty_dir
):
    assert jobs.source_mixture(spark, sample_dir).count() == pytest.approx(
        1000, rel=0.12
    )
    assert jobs.source_mixture(spark, empty_dir).count() == 0
