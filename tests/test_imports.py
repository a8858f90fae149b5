"""Tests for ingesting external data. Malformed files are synthetic."""

import shutil
from datetime import date
from xml.etree import ElementTree

import pytest

from shelfready.functions.marc import RECORD_TYPE
from shelfready.sources.marcxml_dump import read_dump, write_dump
from shelfready.sources.tables import create_small_table
from tests.support import to_marcxml, bag, field, plain, record


def test_dump_round_trip_preserves_records(spark, tmp_path):
    titles = [
        " lead and trail ",
        " ",
        "A & <b> ]]> </record>",
        "書 😀",
        "a\r\nb\tc",
        "007",
        "",
    ]
    records = [record(field("245", '" ', a=title), field("500")) for title in titles]
    records_df = create_small_table(
        spark, f"marc {RECORD_TYPE}", [(marc,) for marc in [*records, None]]
    )
    write_dump(records_df.repartition(2), f"{tmp_path}/dump")
    xml_roots = [
        ElementTree.parse(path).getroot() for path in tmp_path.glob("dump/*.xml")
    ]
    assert sum(map(len, xml_roots)) == len(records)
    assert bag(read_dump(spark, f"{tmp_path}/dump")) == {
        plain([marc]): 1 for marc in records
    }


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    elements = "\n".join(to_marcxml(record(number=str(n))) for n in range(200))
    (tmp_path / "all.xml").write_text(f"<collection>{elements}</collection>")
    records_df = read_dump(spark, str(tmp_path))
    assert records_df.rdd.getNumPartitions() > 4
    assert bag(records_df) == {plain([record(number=str(n))]): 1 for n in range(200)}
