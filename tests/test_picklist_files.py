"""Tests for the CSV picklist format read by cataloguers' tools and by the import."""

import csv
import random

import pytest
from shelfready.sources.files import Folder
from shelfready.sources.picklist_files import PICKLIST_COLUMNS, PicklistFiles
from shelfready.sources.tables import create_small_table

TYPES = {"item_id": "bigint", "bib_id": "bigint", "item_created": "timestamp_ntz"}


def export(spark, output_dir, rows, **include_vendor_by_profile):
    columns = [*PICKLIST_COLUMNS, "language_code"]
    schema = ", ".join(f"{name} {TYPES.get(name, 'string')}" for name in columns)
    df = create_small_table(
        spark, schema, [[row.get(name) for name in columns] for row in rows]
    )
    PicklistFiles(Folder(spark, output_dir)).write(df, include_vendor_by_profile)


def read_csv_files(output_dir, profile):
    for path in sorted((output_dir / f"profile={profile}").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


def test_large_picklist_is_sorted_across_part_files_with_headers(
    spark, tmp_path, many_partitions
):
    rows = [
        {"profile": "p", "language_code": "ba"[n % 2], "item_id": n} for n in range(400)
    ]
    export(spark, tmp_path, rows, p=False)
    files = list(read_csv_files(tmp_path, "p"))
    assert len(files) > 1
    assert {tuple(file[0]) for file in files} == {PICKLIST_COLUMNS[1:-2]}
    item_ids = [int(row[2]) for file in files for row in file[1:]]
    assert item_ids == [*range(1, 400, 2), *range(0, 400, 2)]


def test_identifiers_are_excel_escaped_and_empty_picklist_keeps_header(spark, tmp_path):
    export(
        spark,
        tmp_path,
        [{"profile": "p", "isbn": "007", "oclcnum": "", "vendor": "V"}],
        p=True,
    )
    ((header, row),) = read_csv_files(tmp_path, "p")
    cells = dict(zip(header, row, strict=True))
    assert (cells["isbn"], cells["oclcnum"], cells["vendor"]) == ('="007"', '=""', "V")
    export(spark, tmp_path, [], p=True)
    assert list(read_csv_files(tmp_path, "p")) == [[header]]
