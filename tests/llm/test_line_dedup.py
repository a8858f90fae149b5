"""Tests for line-level deduplication."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfready.llm import jobs, line_dedup, sql
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, corpus, fetch_sql_rows
from tests.support import bag, get_final_plan

NOTICE = "This notice is on very many pages"


def brute_force_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, max_id_by_line.get(normalize(line), doc_id))
        ]
        result[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return result


def run_line_dedup(spark, rows):
    deduped_df = line_dedup.drop_repeated_lines(corpus(spark, rows))
    return bag(deduped_df, "doc_id", "text", "n_lines", "n_dropped")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_repeated_line_report_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter(fetch_sql_rows(data_dir, sql.REPEATED_LINE_REPORT))
    assert bag(jobs.repeated_line_report(spark, data_dir)) == expected


def test_max_doc_id_keeps_all_occurrences_of_duplicate_line(spark):
    rare_line = "only two documents have this"
    short_line = "é" * 19
    rows = [
        (1, f"a\n{NOTICE}\n{rare_line}\n{rare_line}\n{short_line}"),
        (2, f" \t{NOTICE.upper()}\r\n{rare_line}\n{short_line}\n"),
        (3, f"{NOTICE}\n{short_line}\n{NOTICE}"),
        (0, NOTICE),
    ]
    assert set(run_line_dedup(spark, rows)) == {
        (0, "", 1, 1),
        (1, f"a\n{rare_line}\n{rare_line}\n{short_line}", 5, 1),
        (2, f"{rare_line}\n{short_line}\n", 4, 1),
        (3, rows[2][1], 3, 0),
    }


def test_matches_brute_force_on_edge_cases_hot_keys_and_long_bitmaps(
    spark, many_partitions
):
    rng = random.Random(0)
    line_pool = ["", "É" * 20, "é" * 20, f"\xa0{NOTICE}"]
    line_pool += [f"one of the rarer lines {n}" for n in range(900)]
    rows = [
        (n, "\n".join([NOTICE, *rng.choices(line_pool, k=2)])) for n in range(100, 1500)
    ]
    lines = [
        NOTICE if n in (0, 63, 64, 127, 1000, 4990) else f"own {n}" for n in range(5000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (50, "\n".join(lines)),
        (None, NOTICE),
        (50, NOTICE),
        rows[0],
        rows[-1],
    ]
    rows += [(60, "one document has this in three rows")] * 3
    assert run_line_dedup(spark, rows) == brute_force_dedup(rows)


def test_keep_bitmap_omits_words_with_no_dropped_lines(spark):
    rows = [(1, "\n" * 130 + NOTICE + "\n" * 500), (2, NOTICE), (3, NOTICE)]
    bitmaps = line_dedup.build_keep_bitmaps(corpus(spark, rows))
    assert set(bag(bitmaps, "doc_id", "keep")) == {(1, ((2, ~4),)), (2, ((0, ~1),))}


def test_salting_avoids_skew_with_one_range_shuffle_and_no_python_udfs(
    spark, many_partitions
):
    docs = corpus(
        spark, [(n, f"{NOTICE}\nthe own line of document {n}") for n in range(6000)]
    )
    salted_df = line_dedup._salt_hot_keys(line_dedup._extract_line_keys(docs, 20))
    occurrences_df = line_dedup._with_first_occurrence(
        line_dedup.materialize(salted_df)
    )
    assert re.findall(r"Exchange (\w+)", get_final_plan(occurrences_df)) == [
        "rangepartitioning"
    ]
    assert (
        max(bag(occurrences_df.selectExpr("spark_partition_id()")).values())
        < 12_000 / 6
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_final_plan(line_dedup.drop_repeated_lines(docs))
    )
