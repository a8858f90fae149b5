"""Test the time-to-catalogue survival curve against hand-calculated values."""

from datetime import datetime

from shelfready.plans.backlog import time_to_catalogue
from tests.support import assert_rows, make_catalog_tables, write_extract


def test_uncatalogued_items_stay_at_risk_until_censored(spark, tmp_path):
    # (day received, day catalogued) in January; None means the item is not yet catalogued.
    items = [(1, 3), (27, None), (1, 6), (22, None), (1, 21), (9, 8), (2, None)]
    tables = make_catalog_tables(*({"bib_id": n} for n in range(len(items))))
    for n, (received_day, catalogued_day) in enumerate(items):
        tables["mfhd_item"][n]["create_date"] = datetime(2024, 1, received_day, 23)
        if catalogued_day:
            tables["mfhd_master"][n]["normalized_call_no"] = "PR1"
            tables["item_status"][n].update(
                item_status=1, item_status_date=datetime(2024, 1, catalogued_day)
            )
    tables["item_status"] *= 2
    tables["bib_text"][-1]["language_code"] = "ENG"
    assert_rows(
        time_to_catalogue(spark, write_extract(tmp_path, **tables)),
        ("Roman", 2, 5, 1, 0, 0.8),
        ("Roman", 5, 4, 1, 1, 0.6),
        ("Roman", 10, 2, 0, 1, 0.6),
        ("Roman", 20, 1, 1, 0, 0.0),
        ("Other", 30, 1, 0, 1, 1.0),
    )
