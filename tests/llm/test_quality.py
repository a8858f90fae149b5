"""Tests for the quality ledger, filtering policies and rule ablations."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfready.llm import jobs, quality, sql
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    fetch_sql_rows,
    stored,
    split_words,
)
from tests.support import bag

CLEAN_TEXT = " ".join(f"word{n}" for n in range(60))
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(CLEAN_TEXT.split()[:49]),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\n".join(
        ["again", *(f"again\nagain\nline{n}" for n in range(3)), CLEAN_TEXT]
    ),
    "odd_word_length": CLEAN_TEXT.replace("word", "longwindedword"),
    "few_letter_words": CLEAN_TEXT.replace("word", "1234"),
    "shouting": CLEAN_TEXT.upper(),
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        CLEAN_TEXT,
        LOW_QUALITY_TEXTS["too_short"].upper(),
    ]
    path = f"{tmp_path_factory.mktemp('quality')}/ledger"
    return quality.write_ledger(corpus(spark, enumerate(texts)), path)


def test_computes_metrics_for_edge_case_rows(spark, tmp_path):
    ledger_df = quality.write_ledger(
        corpus(spark, EDGE_CASE_ROWS), f"{tmp_path}/ledger"
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert bag(ledger_df, *columns) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert set(bag(ledger_df.where("n_words = 0"), "failures")) == {(1,)}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter(fetch_sql_rows(data_dir, sql.QUALITY_VERDICTS))
    assert bag(jobs.quality_verdicts(spark, data_dir)) == expected


def test_each_rule_violation_sets_only_its_own_bit(ledger):
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    assert set(bag(ledger, "doc_id", "failures")) == set(
        enumerate([1, 2, 4, 8, 16, 32, 64, 0, 65])
    )


def test_base_rules_at_threshold_boundaries(spark, tmp_path):
    repeated_text = (
        f"{generate_text(0, 25)} {generate_text(1, 25)} {generate_text(0, 25)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        f"{repeated_text} {generate_text(2, 25)}",
        f"{repeated_text} {generate_text(2, 24)}",
    ]
    ledger_df = quality.write_ledger(
        corpus(spark, enumerate(texts)), f"{tmp_path}/ledger"
    )
    passed_df = quality.apply_policy(ledger_df, quality.BASE_POLICY).where("kept")
    assert set(bag(passed_df, "doc_id")) == {(1,), (2,)}


def test_ablations_match_leave_one_out_policies(ledger):
    ablations = {row.rule: row for row in quality.compute_ablations(ledger).collect()}
    for rule in quality.RULES:
        ablated_policy = quality.QualityPolicy(3, tuple(set(quality.RULES) - {rule}))
        passed_df = quality.apply_policy(ledger, ablated_policy).where("kept")
        assert ablations[rule].n_kept_without == passed_df.count()
    assert tuple(ablations["shouting"]) == ("shouting", 2, 1, 60, 2)
    assert set(bag(quality.compute_ablations(ledger.limit(0)).drop("rule"))) == {
        (0, 0, 0, 0)
    }


def test_policy_rejects_unknown_rules_and_outdated_ledgers(ledger):
    with pytest.raises(ValueError, match="unknown quality rules: dull"):
        quality.QualityPolicy(3, ("dull",))
    outdated_ledger = ledger.withColumn("evaluated", F.col("evaluated").bitwiseAND(3))
    assert (
        quality.apply_policy(outdated_ledger, quality.BASE_POLICY).where("kept").count()
        == 6
    )
    with pytest.raises(Exception, match="lacks a rule of policy 2"):
        quality.apply_policy(outdated_ledger).collect()


def test_standard_policy_agrees_with_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in stored(large_sample_dir, "labels")
    }
    rows = (
        jobs.quality_verdicts(spark, large_sample_dir)
        .where("NOT base_failed")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_ablations_job_reuses_stored_ledger_without_reading_documents(
    spark, sample_dir, tmp_path
):
    verdicts = jobs.quality_verdicts(spark, sample_dir, f"{tmp_path}/ledger").collect()
    ablations_df = jobs.quality_ablations(
        spark, f"{tmp_path}/nothing", f"{tmp_path}/ledger"
    )
    too_short = ablations_df.where("rule = 'too_short'").first()
    assert too_short.n_kept_without == sum(row.failures in (0, 1) for row in verdicts)
    assert ablations_df.collect() == jobs.quality_ablations(spark, sample_dir).collect()
