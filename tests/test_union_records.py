"""Tests for matching union catalog records to waiting titles, using small hand-checkable cases."""

from shelfready.plans.catalog import already_catalogued_twins, repaired_isbn_worklist
from shelfready.plans.union_records import (
    copy_confirmation,
    copy_overlay,
    copy_under_other_keys,
)
from tests.support import (
    to_marcxml,
    bag,
    field,
    member_record,
    plain,
    record,
    make_catalog_tables,
    write_extract,
)


def answers(*pairs):
    return [
        {"response_id": n, "identifier": identifier, "body": to_marcxml(marc)}
        for n, (identifier, marc) in enumerate(pairs, start=1)
    ]


def test_overlay_merges_only_confirmed_copy_and_preserves_local_fields(spark, tmp_path):
    title = field("245", a="Über Bienen /")
    local_note = field("904", e=None)
    union_record = member_record(
        title, field("250", a="2nd ed."), field("994", a="theirs"), number="07"
    )
    tables = make_catalog_tables(
        {
            "bib_id": 1,
            "isbn": "1",
            "marc": record(field("245", a="über bienen."), local_note),
        },
        {"bib_id": 2, "isbn": "1", "marc": record(title, field("250", a="1st ed."))},
        {"bib_id": 3, "isbn": "1"},
    )
    data_dir = write_extract(
        tmp_path, **tables, lookup_responses=answers(("1", union_record))
    )
    flags = bag(
        copy_confirmation(spark, data_dir),
        "bib_id",
        "title_ok",
        "edition_ok",
        "confirmed",
    )
    assert set(flags) == {
        (1, True, None, True),
        (2, True, False, False),
        (3, None, None, False),
    }
    merged = bag(copy_overlay(spark, data_dir), "bib_id", "oclcnum", "datafields")
    assert set(merged) == {
        plain((1, "07", [*union_record["datafields"][:-1], local_note]))
    }


def test_alternate_key_matches_only_current_member_copy(spark, tmp_path):
    isbn13_field = field("020", a="9780306406157 (pbk.)")
    isbn10_field = field("020", a="080442957X")
    tables = make_catalog_tables(
        {"bib_id": 1, "isbn": "0-306-40615-2"},
        {"bib_id": 2, "isbn": "9780306406157"},
        {"bib_id": 3, "isbn": "080442957X"},
    )
    responses = answers(
        ("9780306406157", member_record(isbn13_field, number="A")),
        ("other", member_record(isbn10_field, number="B")),
        ("other", record(isbn10_field, number="B")),
    )
    df = copy_under_other_keys(
        spark, write_extract(tmp_path, **tables, lookup_responses=responses)
    )
    assert bag(df, "bib_id", "oclcnum") == {(1, "A"): 1}


def test_malformed_isbn_is_listed_until_looked_up_as_isbn10_or_isbn13(spark, tmp_path):
    raw_isbns = ["0-306-40615-2", " 9780306406157", "0-8044-2957-X"]
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": isbn} for n, isbn in enumerate(raw_isbns))
    )
    responses = answers(("0-306-40615-2", record()), ("080442957X", record()))
    df = repaired_isbn_worklist(
        spark, write_extract(tmp_path, **tables, lookup_responses=responses)
    )
    assert bag(df) == {("9780306406157", 2, 0): 1}


def test_catalogued_duplicates_exclude_self_matches(spark, tmp_path):
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": "0306406152"} for n in (1, 2, 3))
    )
    for bib_id in (1, 2):
        tables["bib_mfhd"].append({"bib_id": bib_id, "mfhd_id": 10 + bib_id})
        tables["mfhd_master"].append(
            {"mfhd_id": 10 + bib_id, "normalized_call_no": f"Q{bib_id}"}
        )
    df = already_catalogued_twins(spark, write_extract(tmp_path, **tables))
    duplicates = bag(df, "bib_id", "n_twins", "twin_bib_id", "call_no")
    assert set(duplicates) == {(1, 1, 2, "Q2"), (2, 1, 1, "Q1"), (3, 2, 1, "Q1")}
