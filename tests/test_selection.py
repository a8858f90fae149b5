"""Tests for candidate selection and staging."""

import pytest

from shelfready.operators.candidates import Selection
from shelfready.plans.selection import select_candidates
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace
from tests.support import (
    bag,
    read_files_under,
    record,
    make_catalog_tables,
    write_extract,
)


def test_isbn_modes_and_language_filters(spark, tmp_path):
    tables = make_catalog_tables(
        {"bib_id": 1, "isbn": "123 (pbk.)"},
        {"bib_id": 2, "isbn": " 123"},
        {"bib_id": 3, "isbn": ""},
        {"bib_id": 4, "isbn": "4", "language_code": None},
        {"bib_id": 5, "isbn": "5", "language_code": "ENG"},
    )
    tables["report_profiles"] = [
        *({"profile": mode, "isbn_mode": mode} for mode in ("token", "raw", "any")),
        {"profile": "foreign", "exclude_languages": True},
    ]
    df = select_candidates(spark, write_extract(tmp_path, **tables))
    expected = {"token": [1], "raw": [1, 2], "any": [1, 2, 3], "foreign": [5]}
    assert bag(df, "profile", "item_id") == {
        (p, n): 1 for p in expected for n in expected[p]
    }


def test_barcodes_always_fan_out_and_orders_only_for_vendor_profiles(spark, tmp_path):
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": "1", "marc": record(place="mx ")} for n in (1, 2, 3))
    )
    tables["item_barcode"] = [{"item_id": n} for n in (1, 1, 2)]
    tables["order_line"] = [
        {"line_item_id": n, "bib_id": 1, "vendor_code": code}
        for n, code in enumerate(["A", "B", None])
    ]
    tables["report_profiles"].append({"profile": "ordered", "with_vendor": True})
    df = select_candidates(spark, write_extract(tmp_path, **tables))
    assert bag(df, "profile", "item_id", "place", "vendor") == {
        ("english", 1, None, None): 2,
        ("english", 2, None, None): 1,
        ("ordered", 1, "mx ", "A"): 2,
        ("ordered", 1, "mx ", "B"): 2,
    }


def test_lookups_use_lowest_candidate_bib_id_per_item(spark, awkward_dir):
    selection = Selection.of(Tables(spark, awkward_dir))
    lowest = {}
    for row in sorted(selection.rows().collect(), key=lambda row: row.bib_id):
        lowest.setdefault((row.profile, row.item_id), (row.bib_id, row.isbn))
    assert lowest and bag(selection.lowest_bibs()) == {
        key + bib: 1 for key, bib in lowest.items()
    }


@pytest.mark.parametrize("profile", ["plain", "a/b: 100%", ""])
def test_rerun_overwrites_only_selected_profile_even_when_empty(
    spark, awkward_dir, tmp_path, profile
):
    before = bag(select_candidates(spark, awkward_dir, str(tmp_path)))
    profile_names = sorted({row[0] for row in before})
    assert profile in profile_names
    select_candidates(
        spark, awkward_dir, str(tmp_path), profiles=[profile], first_item=10**6
    )
    after = bag(Workspace(spark, str(tmp_path)).stage.read(profile_names))
    assert after == {row: count for row, count in before.items() if row[0] != profile}


def test_rejects_unknown_profile_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown profiles: missing"):
        select_candidates(
            spark, awkward_dir, str(tmp_path), profiles=["plain", "missing"]
        )
    assert not read_files_under(tmp_path)
