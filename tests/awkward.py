"""A small synthetic test extract in which nearly every value is an edge case."""

import random
from datetime import date, datetime, timedelta

from tests.support import to_marcxml, field, record

ISBNS = [
    *["0000000000"] * 4,
    *[
        "0306406152",
        "0-306-40615-2 (pbk.)",
        "9780306406157",
        " 9780306406157",
        "080442957x",
    ],
    *["0306406153", "cloth:", "12345\u00a0(v. 1)", "080442957X\t:", "none", "", None],
]
TITLES = [
    b"Plain",
    b"Cut \xc3",
    b' "Quoted", \\ and\r\nbroken ',
    b"\xef\xbf\xbd\xff",
    b"",
    None,
]
LANGUAGES = ["eng", "eng", "eng", "spa", "spa", "ara", "rus", "ENG", "eng ", "", None]
SUBJECT_TAGS = ["650", "650", "653", "657", "677"]
NUMBERS = ["001", "002", "003", "04", "4", "005", "006", "007"]
# Start of daylight saving time in New York: clocks skip from 02:00 to 03:00 on this date.
DST_TRANSITION = datetime(2023, 3, 12, 1, 0)


def tables(seed=7):
    rng = random.Random(seed)
    return {
        **_generate_catalog(rng),
        **_generate_lookups(rng),
        "count_history": _generate_history(rng),
    }


def _generate_record(rng):
    fields = [
        field("019", a=rng.choice([*NUMBERS, "900", "901", ""])),
        field("020", a=rng.choice(["111 (v. 1)", " 222", "333", ""])),
        field("040", "  ", ("b", "eng"), ("b", ""), ("b", "fre")),
        field("042", a=rng.choice(["pcc", " PCC ", "lccopycat"])),
        field(
            "050",
            rng.choice(["00", "04", "10"]),
            a=rng.choice(["PR60", "QA76", "MLCS", ""]),
        ),
        field("090", b=rng.choice([".A1", ""]), a="LAW"),
        field(
            "245",
            a=rng.choice(["One two three /", "one two three four", "A & <b> c", " "]),
        ),
        field("260", b=rng.choice(["Press,", "PRESS", "Other"])),
        field(rng.choice(SUBJECT_TAGS), " 0", a=rng.choice(["Bees.", ". "])),
        field("904", e=rng.choice(["20200101", "1999", ""]), a="x"),
    ]
    return record(
        *rng.sample(fields, rng.randint(4, len(fields))),
        number=rng.choice(NUMBERS),
        level=rng.choice("  IM7"),
        lit=rng.choice("00 1"),
        erec=rng.choice("     so"),
        lang=rng.choice(["eng", "spa", "   "]),
    )


def _generate_local_record(rng):
    marc = _generate_record(rng)
    marc["datafields"] += rng.choice(
        [[], [], [], [field("902", a="")], [field("902", a="done")]]
    )
    fields_with_nulls = [
        field("904") | {"subfields": None},
        field("904", e=None),
        field(None, a="?"),
    ]
    corruptions = [
        {"datafields": None},
        {"controlfields": None, "leader": None},
        {
            "controlfields": [
                {"tag": "008", "value": ""},
                {"tag": "008", "value": "x" * 16},
            ]
        },
        {"datafields": fields_with_nulls},
    ]
    return rng.choice([None, marc | rng.choice(corruptions), marc, marc, marc, marc])


def _generate_catalog(rng):
    dates = [
        None,
        datetime(2024, 2, 2),
        datetime(2024, 2, 1, 23, 59, 59, 120000),
        DST_TRANSITION,
    ]
    dates += [
        datetime(2024, 2, 1) - timedelta(days)
        for days in (89, 90, 364, 365, 1824, 1825)
    ]
    profiles = [
        {
            "profile": "plain",
            "languages": ["eng", "spa"],
            "location_codes": ["main", "main"],
        },
        {"profile": "a/b: 100%", "isbn_mode": "raw", "keep_rule": "member_or_not_full"},
        {"profile": "007", "isbn_mode": "any", "with_vendor": True, "keep_rule": "all"},
        {
            "profile": "video",
            "exclude_languages": True,
            "format_prefix": "g",
            "member_rule": "dvd",
        },
        {
            "profile": "recap",
            "location_codes": ["main", "annex"],
            "member_rule": "recap",
        },
        {"profile": "", "languages": ["ara", None], "keep_rule": "member_good_level"},
        {"profile": "unknown", "isbn_mode": "?", "member_rule": "?", "keep_rule": "?"},
        {"profile": "nowhere", "location_codes": [], "with_vendor": True},
    ]
    return {
        "report_profiles": profiles,
        "shelf_location": [
            {
                "location_id": 1,
                "location_code": "main",
                "location_name": 'Main, "Cage"',
            },
            {"location_id": 2, "location_code": "annex"},
            {"location_id": 3, "location_code": "attic", "location_name": ""},
        ],
        "bib_text": [
            {
                "bib_id": bib_id,
                "language_code": rng.choice(LANGUAGES),
                "isbn": rng.choice(ISBNS),
                "title_brief": rng.choice(TITLES),
                "bib_format": rng.choice(["am", "am", "gm", "GM", None]),
                "suppress_in_opac": rng.choice([*"NNNNNNNNYn", None]),
                "marc": _generate_local_record(rng),
            }
            for bib_id in range(300)
        ],
        "bib_mfhd": [
            {"bib_id": bib_id, "mfhd_id": bib_id + rng.choice([0, 0, 0, 1])}
            for bib_id in rng.choices(range(310), k=450)
        ],
        "mfhd_master": [
            {
                "mfhd_id": mfhd_id,
                "location_id": rng.choice([1, 1, 1, 1, 1, 1, 2, 3, 9, None]),
                "normalized_call_no": rng.choice(
                    [None, None, None, None, "", "", " ", " PR 1"]
                ),
            }
            for mfhd_id in range(300)
        ],
        "mfhd_item": [
            {
                "item_id": item_id,
                "mfhd_id": rng.choice([*range(310), None]),
                "create_date": rng.choice(dates),
            }
            for item_id in range(-5, 400)
        ],
        "item_status": [
            {
                "item_id": item_id,
                "item_status": rng.choice([22, 22, 22, 1]),
                "item_status_date": rng.choice(dates),
            }
            for item_id in rng.choices(range(-5, 410), k=700)
        ],
        "item_barcode": [
            {"item_id": item_id} for item_id in rng.choices(range(-5, 410), k=700)
        ],
        "order_line": [
            {
                "line_item_id": line_item_id,
                "bib_id": rng.choice([*range(310), None]),
                "vendor_code": rng.choice(["V", "v", "", None]),
            }
            for line_item_id in range(500)
        ],
    }


def _generate_lookups(rng):
    identifiers = [(isbn or "").replace("\t", " ").split(" ")[0] for isbn in ISBNS]
    responses = []
    for response_id in range(500):
        xml = to_marcxml(_generate_record(rng))
        other_bodies = [
            "<diagnostics><d>x</d></diagnostics>",
            xml[:90],
            "<html></html>",
            "",
            None,
        ]
        days, minutes = rng.choice([0, 0, 0, 29, 30, 59, 300]), rng.choice(
            range(0, 240, 15)
        )
        responses.append(
            {
                "response_id": response_id,
                "id_kind": rng.choice(["isbn", "isbn", "sn"]),
                "identifier": rng.choice([*identifiers, str(response_id % 40)]),
                "http_status": rng.choice(
                    [200, 503, None] if days == 29 else [200] * 9 + [404]
                ),
                "body": rng.choice([xml] * 12 + other_bodies),
                "fetched_at": DST_TRANSITION + timedelta(days, minutes=minutes),
            }
        )
    checked_dates = [
        date(2024, 2, 1) - timedelta(days) for days in (0, 5, 29, 30, 296, 999, -5, -40)
    ]
    cache = [
        {
            "item_id": item_id,
            "member_rule": rule,
            "checked_on": rng.choice([*checked_dates, None]),
            "guess": rng.choice(["member", "in oclc but not member", "", None]),
            "isbn": rng.choice([*identifiers, None]),
            "elvi": rng.choice([" ", "M", "", None]),
            "oclcnum": rng.choice([*NUMBERS, None]),
            "callno": rng.choice(["A \u2021 B \u2021 \u2021 C", "A\u2021B", "", None]),
        }
        for rule in ("general", "dvd", "recap")
        for item_id in rng.sample(range(420), 200)
    ]
    return {"lookup_responses": responses + responses[::7], "lookup_cache": cache}


def _generate_history(rng):
    stamps = [
        f"{date(2024, 2, 3) - timedelta(days):%Y%m%d}" for days in range(0, 200, 2)
    ]
    stamps += [
        None,
        "Date",
        "20230231",
        "2024-01-05",
        "00000101",
        " 20240105",
        "20240105\n",
    ] * 2
    rows = [
        (rng.choice(["plain", "a/b: 100%", "007", ""]), rng.choice(stamps), count)
        for count in rng.choices([0, 4, 20, 21, 26, 90, None], k=300)
    ]
    rows += [("flat", stamp, 7) for stamp in stamps[:9]]
    rows += [
        ("single", stamps[9], 0),
        ("unreadable", "Date", 1),
        ("video", "20240201", 10**12),
    ]
    return [
        {"run_seq": 3 * i, "profile": profile, "run_stamp": stamp, "n_items": count}
        for i, (profile, stamp, count) in enumerate(rows)
    ]
