"""Tests for writing and loading MARC exchange files. All corrupt records are synthetic."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pytest

from shelfready.functions import iso2709
from shelfready.functions.marc import RECORD_TYPE
from shelfready.plans.exchange import catalog_load_file, load_exchange_files
from shelfready.plans.union_records import copy_overlay
from shelfready.sources.tables import create_small_table
from shelfready.sources.workspace import Workspace
from tests.support import (
    answers,
    assert_rows,
    bag,
    field,
    read_files_under,
    member_record,
    plain,
    record,
    make_catalog_tables,
    write_extract,
)

RECORD = record(field("245", "1 ", a=" Título 書🙂\n", b=""), field("500"), number="42")


def reference_decode(data):
    """Yield each record's leader, control fields and data fields using its declared lengths and offsets."""
    while data:
        raw_record, data = data[: int(data[:5])], data[int(data[:5]) :]
        base_address, control_fields, data_fields = int(raw_record[12:17]), [], []
        assert raw_record[base_address - 1] == 0x1E and raw_record[-1] == 0x1D
        for entry in (
            raw_record[i : i + 12].decode() for i in range(24, base_address - 1, 12)
        ):
            start = base_address + int(entry[7:])
            text, remainder = (
                raw_record[start : start + int(entry[3:7])].decode().split("\x1e")
            )
            indicators, *subfields = text.split("\x1f")
            assert not remainder
            if entry.startswith("00"):
                control_fields.append((entry[:3], text))
            else:
                data_fields.append(
                    (entry[:3], *indicators, [(s[:1], s[1:]) for s in subfields])
                )
        yield plain((raw_record[:24].decode(), control_fields, data_fields))


def encode_records(spark, *records):
    records_df = create_small_table(
        spark, f"n int, marc {RECORD_TYPE}", enumerate(records)
    )
    return iso2709.encode(records_df).orderBy("n").collect()


def load_files(workspace):
    return sorted(Path(workspace.load_files.current().path).glob("part-*"))


def test_encoded_record_matches_expected_bytes(spark):
    marc = {
        "leader": "?????cam  xx?????Ia ????",
        "controlfields": [{"tag": "001", "value": None}],
    }
    marc["datafields"] = [
        field("245", "10", a="é書", b=None),
        field("500") | {"subfields": None},
    ]
    (row,) = encode_records(spark, marc)
    directory = "001000100000" + "245001200001" + "500000300013"
    assert (
        row.record
        == f"00078cam a2200061Ia 4500{directory}\x1e\x1e10\x1faé書\x1fb\x1e  \x1e\x1d"
    )
    assert (row.outcome, row.n_bytes) == ("written", 78)


def test_size_limits_are_inclusive_and_measured_in_bytes(spark):
    def make_record(*field_sizes):
        notes = [
            field("500", a="é" * 2000 + "x" * (size - 4005)) for size in field_sizes
        ]
        return record(*notes) | {"controlfields": None}

    size_cases = [[9999], [10_000], [9999] * 9 + [9862], [9999] * 9 + [9863]]
    rows = encode_records(
        spark, *(make_record(*field_sizes) for field_sizes in size_cases)
    )
    expected = [
        ("written", 10_037),
        ("too_long", None),
        ("written", 99_999),
        ("too_long", None),
    ]
    assert [(row.outcome, row.n_bytes) for row in rows] == expected
    assert next(reference_decode(rows[2].record.encode()))[2] == plain(
        rows[2].marc.datafields
    )


def test_unencodable_records_are_flagged_as_malformed(spark):
    invalid_fields = [
        field(None),
        field("24"),
        field("2é5"),
        field("245", ["", "0"]),
        None,
    ]
    invalid_fields += [
        field("245", [" ", None]),
        field("245", "  ", ("ab", "x")),
        field("245\n"),
    ]
    invalid_fields += [
        field("245", a="x" * 20_000 + separator) for separator in "\x1d\x1e\x1f"
    ]
    records = [*map(record, invalid_fields), record(number="a\x1eb"), None]
    records += [
        record() | {"leader": leader} for leader in (None, "x" * 23, "x" * 25, "é" * 24)
    ]
    assert {row[2:] for row in encode_records(spark, *records)} == {
        ("malformed", None, None)
    }


def test_reference_decoder_reads_overlays_from_exported_files(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    result_df = catalog_load_file(spark, data_dir, str(tmp_path), records_per_file=50)
    written_df = copy_overlay(spark, data_dir).join(
        result_df.where("outcome = 'written'"), "bib_id"
    )
    files = load_files(Workspace(spark, str(tmp_path)))
    decoded_records = [
        marc[1:] for file in files for marc in reference_decode(file.read_bytes())
    ]
    assert 1 < len(files) < len(decoded_records) / 10

    def fill_nulls(fields):
        return [
            (*f[:3], [(s.code, s.value or "") for s in f.subfields or ()])
            for f in fields
        ]

    assert Counter(decoded_records) == Counter(
        plain(([("001", row.oclcnum), ("008", row.f008)], fill_nulls(row.datafields)))
        for row in written_df.collect()
    )


def test_rerun_replaces_load_files_and_quarantine(spark, tmp_path, stopped_before):
    def export(*notes):
        title = field("245", a="Bees")
        bibs = [
            {"bib_id": n, "isbn": str(n), "marc": record(title)}
            for n in range(len(notes))
        ]
        responses = answers(
            {str(n): member_record(title, note) for n, note in enumerate(notes)}
        )
        data_dir = write_extract(
            tmp_path / "extract",
            **make_catalog_tables(*bibs),
            lookup_responses=responses,
        )
        catalog_load_file(spark, data_dir, workspace.root.path)

    def read_exported_notes():
        data = b"".join(file.read_bytes() for file in load_files(workspace))
        return [fields[-1][-1] for _, _, fields in reference_decode(data)]

    workspace = Workspace(spark, f"{tmp_path}/work")
    export(field("500", a="first"), field("500", a="x" * 10_000), field("50"))
    select_exprs = (
        "bib_id",
        "outcome",
        "length(get(marc.datafields[3].subfields, 0).value)",
    )
    quarantined_df = workspace.published("quarantine/load_records").selectExpr(
        *select_exprs
    )
    assert_rows(quarantined_df, (1, "too_long", 10_000), (2, "malformed", None))
    with stopped_before("load_files"):
        export(field("500", a="second"))
    assert read_exported_notes() == [(("a", "first"),)]
    export(field("500", a="second"))
    assert read_exported_notes() == [(("a", "second"),)]
    assert workspace.published("quarantine/load_records").isEmpty()


@pytest.fixture(scope="module")
def sound(spark):
    return encode_records(spark, RECORD)[0].record.encode()


def test_decode_detects_corrupt_lengths_offsets_and_missing_bytes(spark, sound):
    base_address = int(sound[12:17])
    digit_offsets = [
        *range(5),
        *range(12, 17),
        *(i for i in range(24, base_address - 1) if i % 12 >= 3),
    ]
    corrupt_records = [
        sound[:i] + bytes([sound[i] ^ 1]) + sound[i + 1 :] for i in digit_offsets
    ]
    corrupt_records += [sound[:i] + sound[i + 1 :] for i in range(len(sound))]
    corrupt_records += [
        sound.replace(b"\xc3", b"\xff"),
        sound.replace(b"\x1fa", b"_a"),
        b"",
        None,
    ]
    corrupt_records += [
        sound[:12] + b"-0001" + sound[17:],
        random.Random(0).randbytes(200_000),
    ]
    # Still valid: directory entries need not follow the storage order of the fields.
    reordered = sound[:48] + sound[60:72] + sound[48:60] + sound[72:]
    df = create_small_table(
        spark,
        "content binary",
        [[content] for content in (sound, reordered, *corrupt_records)],
    )
    expected = [*reference_decode(sound + reordered), *[None] * len(corrupt_records)]
    assert bag(iso2709.decode(df), "marc") == Counter((marc,) for marc in expected)


def test_file_with_multiple_splits_is_loaded_exactly_once(
    spark, sound, tmp_path, settings, stopped_before
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "in").mkdir()
    corrupt_records = [sound[:30] + b"\x1d", b"\xff\x1d", sound[:-1]]
    (tmp_path / "in/a.mrc").write_bytes(
        b"".join(sound * 40 + content for content in corrupt_records)
    )
    (tmp_path / "in/b.mrc").write_bytes(sound)
    workspace = Workspace(spark, f"{tmp_path}/work")
    with stopped_before("loaded_records"):
        load_exchange_files(spark, f"{tmp_path}/in", workspace.root.path)
    result_df = load_exchange_files(spark, f"{tmp_path}/in", workspace.root.path)

    (marc,) = reference_decode(sound)
    assert marc[1:] == plain(RECORD)[1:]
    assert bag(result_df) == {("loaded", len(sound), 42, *marc): 121} | {
        ("damaged", len(content), None, None, None, None): 1
        for content in corrupt_records
    }
    assert bag(workspace.loaded_records.read(), "bib_id", "marc") == {(42, marc): 121}
    assert {
        bytes(row.content) for row in workspace.damaged_records.read().collect()
    } == {*corrupt_records}
    assert workspace.damaged_records.read().count() == 3

    files_before = read_files_under(tmp_path / "work")
    copied_dir = shutil.copytree(tmp_path / "in", tmp_path / "elsewhere")
    assert bag(load_exchange_files(spark, str(copied_dir), workspace.root.path)) == bag(
        result_df
    )
    assert read_files_under(tmp_path / "work") == files_before


def test_incremental_export_writes_only_records_changed_since_version(spark, tmp_path):
    def export(notes, **options):
        title = field("245", a="Bees")
        bibs = [
            {"bib_id": n, "isbn": str(n), "marc": record(title)}
            for n in range(len(notes))
        ]
        records_by_isbn = {
            str(n): member_record(title, field("500", a=text))
            for n, text in enumerate(notes)
        }
        tables = make_catalog_tables(*bibs) | {
            "lookup_responses": answers(records_by_isbn)
        }
        data_dir = write_extract(tmp_path / "extract", **tables)
        result_df = catalog_load_file(spark, data_dir, workspace.root.path, **options)
        data = b"".join(file.read_bytes() for file in load_files(workspace))
        exported_notes = sorted(
            fields[-1][-1][0][1] for _, _, fields in reference_decode(data)
        )
        assert result_df.where("record IS NOT NULL").count() == len(exported_notes)
        return [
            row.outcome for row in result_df.orderBy("bib_id").collect()
        ], exported_notes

    workspace = Workspace(spark, f"{tmp_path}/work")
    oversized_note = "x" * 10_000
    assert export(["a", "b", oversized_note]) == (
        ["written", "written", "too_long"],
        ["a", "b"],
    )
    expected = ["unchanged", "written", "written"], ["B", "c"]
    assert export("aBc", since_version=1) == expected
    assert export("aBc", since_version=1) == expected
    assert export("abc", since_version=3) == (
        ["unchanged", "written", "unchanged"],
        ["b"],
    )
    reloaded_df = load_exchange_files(spark, workspace.load_files.current().path)
    assert_rows(reloaded_df.select("outcome"), ("loaded",))
    with pytest.raises(FileNotFoundError, match="no complete version 9"):
        export("abc", since_version=9)
