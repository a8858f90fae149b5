"""Tests for member-copy rules and feature extraction from MARC records."""

from shelfready.functions.copy_rules import MEMBER, MEMBER_RULES
from shelfready.operators.responses import evaluate_responses
from shelfready.sources.tables import create_small_table
from tests.support import to_marcxml, field, record

CALL_NUMBER = field("050", a="PR6045")
LC_SUBJECT = field("650", " 0", a="Bees")
OTHER_SUBJECT = field("650", " 7", a="Bees")

# Case name -> (record, space-separated rules that classify it as member copy).
CASES = {
    "complete": (record(CALL_NUMBER, LC_SUBJECT), "general dvd"),
    "other subject list": (record(CALL_NUMBER, OTHER_SUBJECT), "general dvd"),
    "no subject": (record(CALL_NUMBER), ""),
    "fiction": (record(CALL_NUMBER, lit="1"), "general dvd"),
    "literary form blank": (record(CALL_NUMBER, lit=" "), ""),
    "online": (record(CALL_NUMBER, LC_SUBJECT, erec="o"), "dvd"),
    "placeholder": (record(field("050", a="MLCS", b="2015"), LC_SUBJECT), "dvd"),
    "050 without values": (record(field("050", a=""), OTHER_SUBJECT), "general dvd"),
    "090 read by position": (
        record(field("090", b=".A1", a="LAW"), OTHER_SUBJECT),
        "general dvd",
    ),
    "no call number": (record(LC_SUBJECT), "dvd recap"),
    "tests met by two fields": (record(OTHER_SUBJECT, field("653", " 0")), "dvd recap"),
    "657 is no subject": (record(CALL_NUMBER, field("657", " 0")), ""),
    "677 is a subject": (record(CALL_NUMBER, field("677", " 7")), "general dvd"),
}


def evaluate_records(spark, *records):
    rows = [(n, 200, to_marcxml(marc)) for n, marc in enumerate(records)]
    responses_df = create_small_table(
        spark, "n int, http_status int, body string", rows
    )
    return evaluate_responses(responses_df).orderBy("n").collect()


def test_member_rules(spark):
    rows = evaluate_records(spark, *(marc for marc, _ in CASES.values()))
    matched_rules = [
        " ".join(r for r in MEMBER_RULES if row[f"guess_{r}"] == MEMBER) for row in rows
    ]
    assert dict(zip(CASES, matched_rules)) == {
        name: rules for name, (_, rules) in CASES.items()
    }


def test_uses_only_last_authentication_code(spark):
    pcc_field = field("042", a=" PCC ")
    copycat_field = field("042", a="lccopycat")
    rows = evaluate_records(
        spark, record(pcc_field, copycat_field), record(copycat_field, pcc_field)
    )
    assert [row.pcc for row in rows] == ["no", "042 pcc"]


def test_extracts_features_across_repeated_fields(spark):
    fields = [
        field("090", a="Z695"),
        field("050", "04", a="A1"),
        field("050", "10", a="B2"),
        field("040", "  ", ("b", "eng"), ("b", ""), ("b", "fre")),
    ]
    (row,) = evaluate_records(spark, record(*fields, number="0042", lang="spa"))
    assert (row.callno, row.cat_lang, row.lc_copy) == (
        "A1|B2|Z695",
        "eng, fre",
        "050 00",
    )
    assert (row.oclcnum, row.elvi, row.record_type, row.lang) == (
        "0042",
        " ",
        "a",
        "spa",
    )
