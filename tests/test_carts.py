"""Tests for cart pull lists and the per-group row numbering they depend on."""

import csv
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfready.operators.carts import assign_cart_slots
from shelfready.operators.skew import with_group_row_number
from shelfready.plans.picklists import cart_pull_lists
from shelfready.sources.tables import SCHEMAS, create_small_table
from tests.support import (
    assert_rows,
    bag,
    make_catalog_tables,
    count_rows_per_task,
    write_extract,
)

TITLE = 'A "quoted",\r\nbroken title '


def read_printed_lines(work_dir, profile):
    rows = []
    for path in sorted(work_dir.glob(f"carts/profile={profile}/*.csv")):
        with open(path, newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_shared_item_is_assigned_to_smallest_picklist(spark, tmp_path, many_partitions):
    languages = {1: "eng", 2: "eng", 3: "spa", 4: "eng"}
    tables = make_catalog_tables(
        *({"bib_id": n, "language_code": code} for n, code in languages.items())
    )
    tables["bib_text"][0]["title_brief"] = TITLE.encode()
    tables["bib_mfhd"].append({"bib_id": 2, "mfhd_id": 1})
    tables["mfhd_item"][3]["mfhd_id"] = 1
    barcodes = [(1, " b ", 1), (1, "c", 1), (1, "a", 2), (1, " ", 1), (2, "a", 2)]
    tables["item_barcode"] += [
        dict(item_id=n, barcode=b, barcode_status=s) for n, b, s in barcodes
    ]
    profile_languages = {"all": ["eng", "spa"], "spanish": ["spa"], "tied": ["spa"]}
    tables["report_profiles"] = [
        {"profile": name, "languages": codes, "isbn_mode": "any", "keep_rule": "all"}
        for name, codes in profile_languages.items()
    ]
    data_dir = write_extract(tmp_path / "extract", **tables)
    assert_rows(
        cart_pull_lists(spark, data_dir, str(tmp_path), cart_size=2),
        (1, "all", 1, 1, 1, 1, 1, TITLE, "b"),
        (4, "all", 1, 1, 1, 2, 1, TITLE, None),
        (2, "all", 1, 1, 2, 1, 2, "Title", None),
        (3, "spanish", 3, 1, 1, 1, 3, "Title", None),
    )
    pull_order = [
        (row["item_id"], row["title"]) for row in read_printed_lines(tmp_path, "all")
    ]
    assert pull_order == [("1", TITLE), ("4", TITLE), ("2", "Title")]

    tables["report_profiles"][1]["languages"] = ["cat"]
    cart_pull_lists(spark, write_extract(tmp_path / "extract", **tables), str(tmp_path))
    assert [len(read_printed_lines(tmp_path, name)) for name in profile_languages] == [
        3,
        0,
        1,
    ]


def test_skewed_location_is_distributed_across_tasks(spark, many_partitions):
    picklist_df = spark.range(90_000).selectExpr(
        "'p' AS profile",
        "id AS item_id",
        "id AS bib_id",
        "if(id % 3 = 0, 0, 1 + id % 200) AS location_id",
        "hash(id) % 500 AS mfhd_id",
        "'' AS title",
    )
    empty_barcodes_df = create_small_table(spark, SCHEMAS["item_barcode"])
    carts_df = assign_cart_slots(picklist_df, empty_barcodes_df, 25)
    assert max(count_rows_per_task(carts_df)) < 12_000
    row_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy("mfhd_id", "item_id")
    )
    expected_df = picklist_df.select(
        "item_id", F.ceil(row_number / 25), (row_number - 1) % 25 + 1
    )
    assert bag(carts_df, "item_id", "cart_no", "slot_no") == bag(expected_df)
    with pytest.raises(ValueError, match="at least one"):
        assign_cart_slots(picklist_df, empty_barcodes_df, 0)


def test_row_numbers_are_consecutive_with_null_keys_and_ties(spark, many_partitions):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, 0, 0, 0, n % 90]), rng.randrange(30)) for n in range(900)
    ]
    df = create_small_table(spark, "shelf int, place int", rows)
    expected_df = df.withColumn(
        "n", F.expr("row_number() OVER (PARTITION BY shelf ORDER BY place)")
    )
    assert bag(with_group_row_number(df, ["shelf"], ["place"], "n")) == bag(expected_df)
