import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from shelfready.llm import jobs, sql
from shelfready.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from shelfready.llm.fill_in_middle import InfillingConfig, apply_fim, restore_text
from tests.llm.support import EDGE_CASE_ROWS, corpus, fetch_sql_rows
from tests.support import bag

UNITS = {"code_point": r"(?s).", "word": r"(?a)\S+\s*|\s+", "line": r"[^\n]*\n|[^\n]+"}

# FIM sentinels, partial sentinels, and long texts that exercise each container type.
TEXTS = [
    "a <P> b",
    "<M>",
    "<<S<M<P",
    "P>S>M><",
    "αβγ δε\n" * 30_000,
    "🙂x" * 40_000,
    "x",
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS * 6, start=-10)]


def reference_infill(doc_id, text, config):
    text = text or ""
    units = re.findall(UNITS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    hash_values = [int(digest.hexdigest()[n : n + 8], 16) for n in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in config.marks.values())
    if not text or has_sentinel or hash_values[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    parts = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    prefix, middle, suffix = map(str.__add__, config.marks.values(), parts)
    fim_format = "spm" if hash_values[3] % 100 < config.suffix_first_percent else "psm"
    output = (suffix + prefix if fim_format == "spm" else prefix + suffix) + middle
    return doc_id, len(units), fim_format, len(parts[0]), len(parts[1]), output, text


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(0)
    chunks = [
        rng.random(CHUNK_SIZE) < density for density in (0, 0.01, 0.5, 0, 0.999, 1)
    ]
    is_member = np.concatenate([*chunks, rng.random(20_000) < 0.5])
    members = np.flatnonzero(is_member)
    boundaries = BoundarySet(is_member)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert np.array_equal(boundaries.select(np.arange(len(boundaries))), members)
    offsets = np.arange(len(is_member) + 2 * CHUNK_SIZE)
    assert np.array_equal(boundaries.rank(offsets), np.searchsorted(members, offsets))


def test_empty_boundary_set_has_zero_rank_and_raises_on_select():
    boundaries = BoundarySet(np.zeros(10, bool))
    assert boundaries.rank(np.array([0, 99])).tolist() == [0, 0]
    with pytest.raises(IndexError):
        boundaries.select(np.array([0]))


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(seed=2, percent=100, suffix_first_percent=50, unit="word"),
        InfillingConfig(
            unit="line", prefix_mark="[pre|]", middle_mark="[.*]", suffix_mark="«suf»"
        ),
    ],
)
def test_fim_matches_reference_and_round_trips_on_edge_cases(spark, infilling):
    result = apply_fim(corpus(spark, ROWS), infilling).withColumn(
        "before", restore_text(infilling)
    )
    assert bag(result) == Counter(reference_infill(*row, infilling) for row in ROWS)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_round_trip_job_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter(fetch_sql_rows(data_dir, sql.INFILLING_ROUND_TRIP))
    assert bag(jobs.infilling_round_trip(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "choice",
    [
        {"unit": "page"},
        {"prefix_mark": ""},
        {"prefix_mark": "<S>"},
        {"middle_mark": "##"},
    ],
)
def test_config_rejects_unknown_units_and_ambiguous_sentinels(choice):
    with pytest.raises(ValueError):
        InfillingConfig(**choice)
