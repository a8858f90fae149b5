"""Tests for call number sorting and shelflist assignment against hand-computed results."""

from pyspark.sql import functions as F

from shelfready.functions.call_numbers import shelf_key
from shelfready.operators.shelflist import with_shelf_neighbours
from shelfready.plans.union_records import shelflist_assignment
from shelfready.sources.tables import create_small_table
from shelfready.sources.workspace import Workspace
from tests.support import (
    answers,
    assert_rows,
    field,
    record,
    make_catalog_tables,
    count_rows_per_task,
    write_extract,
)


def test_class_numbers_sort_numerically(spark):
    expected = ["P0", "P9", "P9.", "P9 .B", "P9.05", "P09.50 A", "P9.5 B", "P10"]
    expected += [f"P{'9' * 50}", "PA1"]
    df = create_small_table(
        spark, "call_no string", [[text] for text in reversed(expected)]
    )
    assert [
        text for (text,) in df.orderBy(shelf_key(F.col("call_no"))).collect()
    ] == expected


def test_assigns_neighbours_and_routes_collisions_to_review(spark, tmp_path):
    call_numbers = [
        [
            field("090", a="A1"),
            field("050", a="2020/1"),
            field("050", a="PR10", b=".B2"),
        ],
        [field("050", a="LAW"), field("090", "  ", ("a", ""), ("a", "PR9.50"))],
        [field("050", a="Z1")],
        [field("050", a="MLCS 2020")],
    ]
    title = field("245", a="Bees")
    subject = field("650", a="Bees")
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": str(n), "marc": record(title)} for n in range(4))
    )
    tables["bib_mfhd"].append({"bib_id": 2, "mfhd_id": 0})
    shelved = [
        (10, 1, "PR9.5"),
        (11, 1, "PR100"),
        (12, 2, "PR11"),
        (13, 1, " PR11"),
        (14, 2, "Z2"),
    ]
    tables["mfhd_master"] += [
        {"mfhd_id": n, "location_id": loc, "normalized_call_no": text}
        for n, loc, text in shelved
    ]
    responses = answers(
        {
            str(n): record(title, subject, *fields)
            for n, fields in enumerate(call_numbers)
        }
    )
    data_dir = write_extract(tmp_path / "extract", **tables, lookup_responses=responses)
    assert_rows(
        shelflist_assignment(spark, data_dir, str(tmp_path)),
        (0, 0, 1, "PR10 .B2", 10, 11, 0),
        (1, 1, 1, "PR9.50", None, 10, 1),
        (2, 2, 1, "Z1", 11, None, 0),
    )
    workspace = Workspace(spark, str(tmp_path))
    assert_rows(
        workspace.published("shelflist/updates"), (0, 1, "PR10 .B2"), (2, 1, "Z1")
    )
    assert_rows(workspace.published("shelflist/review").select("mfhd_id"), (1,))


def test_finds_neighbours_across_partitions_of_one_location(spark, many_partitions):
    columns = "id AS mfhd_id", "1L AS location_id", "'A' || id AS no"
    df = spark.range(30_000).selectExpr(*columns)
    proposed_df = df.where("mfhd_id % 10000 != 0").withColumn(
        "bib_id", F.col("mfhd_id")
    )
    master_df = df.where("mfhd_id % 10000 = 0").withColumnRenamed(
        "no", "normalized_call_no"
    )
    result_df = with_shelf_neighbours(
        proposed_df.withColumnRenamed("no", "call_no"), master_df
    )
    assert max(count_rows_per_task(result_df)) < 15_000
    assert_rows(
        result_df.groupBy(
            F.expr("mfhd_id div 10000"), "prev_mfhd_id", "next_mfhd_id"
        ).count(),
        (0, 0, 10_000, 9999),
        (1, 10_000, 20_000, 9999),
        (2, 20_000, None, 9999),
    )
