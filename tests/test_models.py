"""Tests for model accuracy on held-out rows and behavior with little training data."""

from itertools import combinations
from math import comb

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfready.models.classifiers import with_predicted_class
from shelfready.plans import predictions
from shelfready.plans.catalog import duplicate_bibs_by_isbn
from shelfready.plans.sql import build_statements
from shelfready.sources.tables import create_small_table
from tests.support import (
    to_marcxml,
    assert_matches_sql,
    assert_rows,
    bag,
    field,
    record,
    make_catalog_tables,
    count_rows_per_task,
    write_extract,
)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_member_copy_predictor_meets_auc_threshold(spark, data_dir):
    predictions_df = predictions.member_copy_predictor(spark, data_dir)
    test_df = predictions_df.where("is_test AND is_member IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    assert (
        evaluator.evaluate(test_df.selectExpr("score", "double(is_member) AS label"))
        > 0.68
    )


def test_every_waiting_bib_has_label_and_score(spark, awkward_dir):
    predictions_df = predictions.member_copy_predictor(spark, awkward_dir)
    labels_sql = f"""
        SELECT bib_id, bool_or(guess = 'member') AS is_member, bib_id % 5 = 0 AS is_test
        FROM ({build_statements()["waiting_items"]}) w
        LEFT JOIN lookup_cache c
            ON c.item_id = w.item_id AND member_rule = 'general' AND guess <> ''
        GROUP BY bib_id"""
    assert_matches_sql(
        predictions_df.where("score BETWEEN 0 AND 1").drop("score"),
        awkward_dir,
        labels_sql,
    )


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    data_dir = write_extract(tmp_path, **make_catalog_tables({"bib_id": 1}))
    predictions_df = predictions.member_copy_predictor(spark, data_dir)
    assert bag(predictions_df) == {(1, None, False, 0.5): 1}


def test_language_classifier_meets_accuracy_threshold(spark, data_dir):
    test_df = predictions.language_from_title(spark, data_dir).where("is_test")
    assert test_df.selectExpr("avg(int(known_lang = predicted_lang))").first()[0] > 0.95


def test_language_training_excludes_test_rows_and_invalid_codes(spark, tmp_path):
    cases = [
        (1, "eng", "the green house", "eng"),
        (2, "rus", "зелёный дом", "rus"),
        (5, "ukr", "зелений дім", "rus"),
        (6, "ENG", "the house", "eng"),
        (7, "eng", "", None),
    ]
    bibs = [
        {"bib_id": bib_id, "language_code": code, "title_brief": title.encode()}
        for bib_id, code, title, _ in cases
    ]
    predictions_df = predictions.language_from_title(
        spark, write_extract(tmp_path, bib_text=bibs)
    )
    assert bag(predictions_df, "bib_id", "predicted_lang") == {
        (case[0], case[3]): 1 for case in cases
    }


def test_call_number_class_predictor_meets_accuracy_threshold(spark, data_dir):
    test_df = predictions.call_number_class_predictor(spark, data_dir).where("is_test")
    assert (
        test_df.selectExpr("avg(int(known_class = predicted_class))").first()[0] > 0.72
    )


def test_class_label_comes_from_first_valid_call_number(spark, tmp_path):
    subject = field("650", a="Bees")
    records = [
        record(field("050", a="MLCS 1"), field("090", a="QL568"), subject, number="10"),
        record(subject, number="11"),
        record(field("050", a="PR1"), number="12"),
    ]
    responses = [
        {"response_id": n, "identifier": "1", "body": to_marcxml(marc)}
        for n, marc in enumerate(records)
    ]
    data_dir = write_extract(tmp_path, lookup_responses=responses)
    predictions_df = predictions.call_number_class_predictor(spark, data_dir)
    assert set(bag(predictions_df)) == {
        ("10", "Q", True, None),
        ("11", None, False, None),
    }


def test_duplicate_matcher_recall_and_precision_without_isbn_features(spark, data_dir):
    groups = duplicate_bibs_by_isbn(spark, data_dir).collect()
    n_true_pairs = sum(
        a % 2 == 0 for group in groups for a, _ in combinations(group.bib_ids, 2)
    )
    match_counts = bag(
        predictions.duplicate_bib_matcher(spark, data_dir).where("is_test"), "same_isbn"
    )
    assert match_counts[True,] / n_true_pairs > 0.65
    assert match_counts[True,] / (match_counts[True,] + match_counts[False,]) > 0.9


def make_bib_row(bib_id, title, publisher="Press", pages=100, isbn=None):
    fields = (
        field("245", a=title),
        field("264", b=publisher),
        field("300", a=f"{pages} p."),
    )
    return {"bib_id": bib_id, "isbn": isbn, "marc": record(*fields)}


def test_pairs_require_similar_titles_and_same_or_missing_imprint(spark, tmp_path):
    bibs = [
        make_bib_row(n, "Collected poems", publisher)
        for n, publisher in enumerate("AAB")
    ]
    bibs += [make_bib_row(n, "On bees") for n in (6, 7)] + [
        {"bib_id": 8, "title_brief": b"On bees."}
    ]
    pairs_df = predictions.duplicate_bib_matcher(
        spark, write_extract(tmp_path, bib_text=bibs)
    )
    scored_df = pairs_df.where(F.col("score").between(0, 1)).select("bib_a", "bib_b")
    assert_rows(scored_df, (0, 1), *combinations((6, 7, 8), 2))


@pytest.mark.parametrize(("n_copies", "n_variants"), [(101, 21), (1000, 200)])
def test_generates_all_pairs_regardless_of_group_size(
    spark, tmp_path, n_copies, n_variants
):
    bibs = [
        make_bib_row(n, "Collected poems", isbn="0306406152") for n in range(n_copies)
    ]
    bibs += [
        make_bib_row(5000 + n, "Report", pages=n, isbn="0140449132")
        for n in range(n_variants)
    ]
    pairs_df = predictions.duplicate_bib_matcher(
        spark, write_extract(tmp_path, bib_text=bibs)
    )
    rows_per_task = count_rows_per_task(pairs_df.where("same_isbn AND bib_a < bib_b"))
    assert (
        sum(rows_per_task)
        == pairs_df.distinct().count()
        == comb(n_copies, 2) + comb(n_variants, 2)
    )
    assert max(rows_per_task) < 300_000


@pytest.mark.parametrize("n_classes", [20, 400])
def test_feature_count_is_independent_of_class_count(spark, monkeypatch, n_classes):
    feature_counts = set()
    original_fit = NaiveBayes.fit

    def fit_and_record_feature_count(estimator, df):
        model = original_fit(estimator, df)
        feature_counts.add(model.numFeatures)
        return model

    monkeypatch.setattr(NaiveBayes, "fit", fit_and_record_feature_count)
    # Each class has unique tokens. A row with no tokens is assigned the most frequent class.
    rows = [(f"c{n}", [f"w{n}", f"v{n}"], False) for n in [*range(n_classes), 13]]
    rows.append(("c13", [], True))
    rows = create_small_table(
        spark, "name string, tokens array<string>, is_test boolean", rows
    )
    assert (
        with_predicted_class(rows, "name", "guess", 0.05)
        .where("name != guess")
        .isEmpty()
    )
    assert feature_counts == {32_768}
