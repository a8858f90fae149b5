"""Scalability tests for skew handling, scan pruning and parsing each response body only once."""

import random
import re
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfready.cluster import get_shared_dir
from shelfready.operators.candidates import (
    candidates,
    select_distinct_candidates,
    get_pickable_items,
)
from shelfready.operators.responses import evaluate_responses
from shelfready.operators.skew import (
    possibly_among,
    salted_join,
    skew_safe_join,
    with_running_totals,
)
from shelfready.plans.backlog import backlog_summary, oldest_per_location
from shelfready.plans.cache import cache_upsert, lookup_schedule, lookup_worklist
from shelfready.plans.catalog import bound_with_groups, duplicate_bibs_by_isbn
from shelfready.plans.lookups import (
    marcxml_parse,
    record_features,
    record_version_history,
    redundant_lookups,
)
from shelfready.plans.picklists import copy_quality_mix
from shelfready.plans.selection import selection_funnel, unrouted_items, waiting_items
from shelfready.plans.sql import build_statements
from shelfready.plans.union_records import (
    marc_field_usage,
    non_member_reasons,
    rule_variant_impact,
)
from shelfready.sources.tables import Tables, create_small_table
from tests.support import (
    answers,
    assert_matches_sql,
    bag,
    get_final_plan,
    make_catalog_tables,
    count_rows_per_task,
    write_extract,
)


@pytest.fixture
def cluster_like(settings):
    """Disable auto-broadcast and lower the AQE thresholds to simulate large inputs."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hot_key_is_split_when_joined_to_aggregate(spark, cluster_like, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid()"
    )
    key_counts_df = df.where("key != 1").groupBy("key").count()
    joined_df = skew_safe_join(df, key_counts_df, "key", how)
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == df.join(key_counts_df, "key", how).count()


def test_selection_uses_skew_join_for_hot_holding(spark, data_root, cluster_like):
    tables = Tables(spark, str(data_root / "sf0.01"))
    min_mfhd_id = tables.mfhd_master.agg(F.min("mfhd_id")).first()[0]
    items_df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS item_id",
        f"{min_mfhd_id} + if(id % 3 = 0, 0, id % 2000) AS mfhd_id",
        "timestamp_ntz'2020-01-01' AS create_date",
        "22 AS item_status",
    )
    tables = tables.replace(
        mfhd_item=items_df.drop("item_status"),
        item_status=items_df.select("item_id", "item_status"),
        item_barcode=items_df.select("item_id"),
    )
    assert re.search(
        r"\(skew=true\) \[key_hash#\w+, mfhd_id", get_final_plan(candidates(tables))
    )


def make_skewed_tables(size, *skewed_entities):
    """Build a catalog with one bib and one waiting item, expanding the given entities to `size`."""
    tables = make_catalog_tables({"bib_id": 0, "isbn": "1"})
    table_keys_by_entity = {
        "bibs": {"bib_text": "bib_id", "bib_mfhd": "bib_id"},
        "items": {
            "mfhd_item": "item_id",
            "item_status": "item_id",
            "item_barcode": "item_id",
        },
        "statuses": {"item_status": None},
        "barcodes": {"item_barcode": None},
    }
    for entity in skewed_entities:
        for table, key in table_keys_by_entity[entity].items():
            tables[table] = [
                tables[table][0] | ({key: n} if key else {}) for n in range(size)
            ]
    return tables


@pytest.mark.parametrize("crowded", [("bibs", "items"), ("statuses", "barcodes")])
@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_join_fan_out_is_distributed_across_tasks(
    spark, settings, tmp_path, crowded, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    df = candidates(
        Tables(spark, write_extract(tmp_path, **make_skewed_tables(3000, *crowded)))
    )
    rows_per_task = count_rows_per_task(df)
    assert (
        sum(rows_per_task) == 3000 * 3000
        and max(rows_per_task) < sum(rows_per_task) / 4
    )


@pytest.mark.parametrize("job", [waiting_items, unrouted_items])
def test_item_reports_distribute_bib_item_fan_out(spark, tmp_path, job):
    tables = make_skewed_tables(3000, "bibs", "items") | {"report_profiles": []}
    rows_per_task = count_rows_per_task(job(spark, write_extract(tmp_path, **tables)))
    assert (
        sum(rows_per_task) == 3000 * 3000
        and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_salted_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr("shelfready.operators.skew._TILE_SIDE", 4)
    rng = random.Random(3)
    left, right = (
        [
            (rng.choice([0, 0, 1, None, n]), n, rng.choice([1, 1, 2, 23]))
            for n in range(40)
        ]
        for _ in range(2)
    )
    expected = {
        (k, a, b): m * n for k, a, m in left for j, b, n in right if k == j is not None
    }
    left = create_small_table(spark, "key int, a int, n_copies int", left)
    right = create_small_table(spark, "key int, b int, n_copies int", right)
    assert bag(salted_join(left, right, "key")) == expected


def test_lookups_avoid_bib_item_fan_out_within_holding(spark, tmp_path):
    tables = make_skewed_tables(100_000, "bibs", "items")
    data_dir = write_extract(tmp_path, **tables, lookup_responses=answers({"1": None}))
    assert lookup_worklist(spark, data_dir).first().n_items == 100_000
    assert cache_upsert(spark, data_dir).count() == 100_000
    assert set(bag(copy_quality_mix(spark, data_dir), "n_rows")) == {(10**10,)}


def test_orders_are_not_read_unless_profile_includes_vendors(spark, tmp_path):
    tables = Tables(spark, write_extract(tmp_path, **make_skewed_tables(1)))
    # Deliberately corrupt the file so that any attempt to read it fails.
    (tmp_path / "order_line.parquet").write_text("not Parquet")
    assert candidates(tables).count() == select_distinct_candidates(tables).count() == 1


@pytest.mark.parametrize(
    "job",
    [
        record_features,
        marcxml_parse,
        non_member_reasons,
        rule_variant_impact,
        marc_field_usage,
    ],
)
def test_response_bodies_in_large_log_are_not_sorted_or_shuffled(
    spark, awkward_dir, settings, job
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    nodes = [job(spark, awkward_dir)._jdf.queryExecution().executedPlan()]
    n_scans = 0
    while nodes:
        node = nodes.pop()
        if "body#" in node.output().toString():
            assert not re.search("Sort|Exchange|Aggregate", node.nodeName())
            n_scans += node.children().isEmpty()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    assert n_scans


def test_count_only_jobs_avoid_fan_out_from_duplicate_rows(spark, tmp_path):
    # A naive join would expand this single item to 10**15 candidate rows.
    tables = make_catalog_tables({"bib_id": 1, "isbn": "1"})
    for name in ("bib_mfhd", "item_status", "item_barcode"):
        tables[name] *= 100_000
    data_dir = write_extract(tmp_path, **tables)
    assert selection_funnel(spark, data_dir).first().n_candidates == 10**15
    assert backlog_summary(spark, data_dir).first().total == 10**10
    assert lookup_schedule(spark, data_dir).first().n_items == 1


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    amounts = random.Random(8).choices(range(9), k=1000)
    df = create_small_table(spark, "n int, amount int", enumerate(amounts))
    totals_df = with_running_totals(df, ["n"], total=F.col("amount"))
    assert bag(totals_df, "n", "total") == dict.fromkeys(
        enumerate(accumulate(amounts)), 1
    )


@pytest.mark.parametrize("n_blocks", [13, 150])
def test_version_history_is_correct_across_partition_boundaries(
    spark, awkward_dir, many_partitions, settings, n_blocks
):
    settings({"spark.sql.shuffle.partitions": n_blocks})
    versions_df = record_version_history(spark, awkward_dir)
    assert_matches_sql(
        versions_df, awkward_dir, build_statements()["record_version_history"]
    )


@pytest.mark.parametrize(
    "job", [lookup_schedule, record_version_history, bound_with_groups]
)
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, awkward_dir, many_partitions, job
):
    result_df = job(spark, awkward_dir)
    before = Counter(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == before


def test_saturated_bitmap_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    df = spark.range(-20_000, 20_000)
    keys_df = spark.range(-500, 500)
    assert possibly_among(df, keys_df, ["id"]).count() < 1010
    monkeypatch.setattr("shelfready.operators.skew._BITMAP_WORDS", 8)
    match_counts = bag(possibly_among(df, keys_df, ["id"]))
    assert set(match_counts.values()) == {1}
    assert bag(keys_df) < match_counts


def test_item_range_filter_is_pushed_down_to_all_item_scans(
    spark, awkward_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        get_pickable_items(Tables(spark, awkward_dir), first_item=100)
    )
    assert plan.count("GreaterThanOrEqual(item_id,100)") == 3
    assert "EqualTo(item_status,22)" in plan


def test_filters_on_parsed_fields_do_not_reparse_xml(spark, awkward_dir):
    evaluated_df = evaluate_responses(Tables(spark, awkward_dir).lookup_responses)
    plan = get_final_plan(evaluated_df.where("guess_general = 'member' AND elvi = ' '"))
    assert plan.count("from_xml(") == 1
    assert "Python" not in plan


def test_redundant_lookups_prunes_body_column(spark, awkward_dir):
    assert "body" not in get_final_plan(redundant_lookups(spark, awkward_dir))


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(oldest_per_location(spark, awkward_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_duplicate_isbn_groups_collect_only_bib_ids(spark, tmp_path):
    title_languages = [("A", "eng"), ("a", "eng"), ("A", "ger"), ("", ""), (None, None)]
    bibs = [("9780306406157", *pair) for pair in title_languages] + [
        ("9780140449136", None, "")
    ] * 2
    columns = "bib_id", "isbn", "title_brief", "language_code"
    rows = [dict(zip(columns, (n, *bib))) for n, bib in enumerate(bibs)]
    groups_df = duplicate_bibs_by_isbn(spark, write_extract(tmp_path, bib_text=rows))
    assert sorted(map(tuple, groups_df.collect())) == [
        ("9780140449136", 2, [5, 6], 0, 0),
        ("9780306406157", 5, [0, 1, 2, 3, 4], 2, 3),
    ]
    assert set(re.findall(r"collect_\w+\((\w+)", get_final_plan(groups_df))) == {
        "bib_id"
    }


def test_cluster_without_shared_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
