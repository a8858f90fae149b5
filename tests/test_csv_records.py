"""Tests for multiline CSV records that span input splits. The malformed files are synthetic."""

import csv
import io
import random

from shelfready.sources.csv_records import assemble_records
from shelfready.sources.history_files import read_legacy_history
from tests.support import count_rows_per_task


def set_split_size(settings, n_bytes):
    file_conf = {"maxPartitionBytes": str(n_bytes), "openCostInBytes": "0"}
    settings({f"spark.sql.files.{name}": value for name, value in file_conf.items()})


def read_records_by_file(spark, input_dir, **options):
    records_by_file = {path.name: [] for path in input_dir.iterdir()}
    records_df = assemble_records(
        spark.read.text(str(input_dir), lineSep="\n"), **options
    )
    for position, text in sorted(records_df.collect()):
        records_by_file[position.file.rpartition("/")[2]].append(text)
    return records_by_file


def parsed(text):
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def test_records_from_random_files_match_sequential_csv_reader(
    spark, tmp_path, settings
):
    set_split_size(settings, 37)
    tokens = ['"', '""', ",", ',"', "\n", "\r\n", "\r", "a", "é"]
    rng, files = random.Random(5), {}
    for index in range(12):
        weights = [rng.random() ** 2 + 0.02 for _ in tokens]
        # The last line leaves no quoted field open, whether or not it starts inside one.
        files[f"{index}.csv"] = "".join(rng.choices(tokens, weights, k=300)) + '\nend"'
        (tmp_path / f"{index}.csv").write_bytes(files[f"{index}.csv"].encode())
    for name, records in read_records_by_file(spark, tmp_path).items():
        assert [parsed(text) for text in records] == [
            [fields] for fields in parsed(files[name])
        ]


def test_quoted_fields_span_splits_and_unbalanced_quotes_do_not_merge_records(
    spark, tmp_path, settings
):
    set_split_size(settings, 40)
    lines = [f"{index},x" for index in range(60)]
    files = {
        "long.csv": ["a", '1,"' + "\n\n".join(lines[:30]) + '"', "b"],
        "unclosed.csv": ['"a\nb"', '1,"slip', *lines[:5]],
        "closed_late.csv": ['1,"slip', *lines, '5" disk', '"a\nb"'],
        "empty.csv": [],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(records))
    assert read_records_by_file(spark, tmp_path, max_bytes=200) == files


def test_multiline_history_preserves_record_order_across_partitions(
    spark, tmp_path, settings, many_partitions
):
    set_split_size(settings, 4000)
    profiles = random.Random(0).choices(
        ["p", "two\nlines", 'a "b",\r\nc', "\n\n", " x\r"], k=3000
    )
    with open(tmp_path / "all.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            ("20240102", n, name) for n, name in enumerate(profiles)
        )
        file.write(
            '20240102,1,"one\nfield",more\r\n20240102,2,"slip\r\n20240102,3000,last'
        )
    history_df = read_legacy_history(spark, str(tmp_path))
    assert max(count_rows_per_task(history_df)) < 500
    rows = sorted(history_df.collect(), key=lambda row: row.place)
    valid_rows = [(row.n_items, row.profile) for row in rows if row.is_readable]
    assert valid_rows == list(enumerate([*profiles, "last"]))
    malformed_lines = [row.misshapen_line for row in rows if not row.is_readable]
    assert malformed_lines == ['20240102,1,"one\nfield",more', '20240102,2,"slip']
