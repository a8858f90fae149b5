"""Test data builders and helpers for comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfready.sources.tables import SCHEMAS

# Default values for columns that a test omits. Omitted columns without a default are null.
DEFAULTS = {
    "bib_text": {
        "language_code": "eng",
        "title_brief": b"Title",
        "bib_format": "am",
        "suppress_in_opac": "N",
    },
    "mfhd_master": {"location_id": 1},
    "mfhd_item": {"create_date": datetime(2023, 1, 1)},
    "item_status": {"item_status": 22},
    "order_line": {"po_id": 1},
    "report_profiles": {
        "languages": ["eng"],
        "exclude_languages": False,
        "location_codes": ["main"],
        "isbn_mode": "token",
        "with_vendor": False,
        "member_rule": "general",
        "keep_rule": "member",
    },
    "lookup_responses": {
        "id_kind": "isbn",
        "http_status": 200,
        "fetched_at": datetime(2024, 1, 9),
    },
    "lookup_cache": {"member_rule": "general"},
}


def fixed_field(lit="0", erec=" ", lang="eng", place="nyu"):
    return f"150826s2015    {place}     {erec}     000 {lit} {lang} d"


def field(tag, indicators="  ", *pairs, **subfields):
    """Build a MARC data field. Pass repeated subfields as (code, value) pairs."""
    values = [
        {"code": code, "value": value} for code, value in [*pairs, *subfields.items()]
    ]
    return {
        "tag": tag,
        "ind1": indicators[0],
        "ind2": indicators[1],
        "subfields": values,
    }


def record(*fields, number="001", level=" ", **codes):
    return {
        "leader": f"00000cam a2200000{level}a 4500",
        "controlfields": [
            {"tag": "001", "value": number},
            {"tag": "008", "value": fixed_field(**codes)},
        ],
        "datafields": list(fields),
    }


def member_record(*fields, **kwargs):
    return record(
        field("050", a="PR6045"), field("650", " 0", a="Orchards."), *fields, **kwargs
    )


def to_marcxml(marc):
    control_fields = (
        f'<controlfield tag="{f["tag"]}">{escape(f["value"])}</controlfield>'
        for f in marc["controlfields"]
    )
    data_fields = (
        f'<datafield tag="{f["tag"]}" ind1="{f["ind1"]}" ind2="{f["ind2"]}">'
        + "".join(
            f'<subfield code="{s["code"]}">{escape(s["value"])}</subfield>'
            for s in f["subfields"]
        )
        + "</datafield>"
        for f in marc["datafields"]
    )
    return f"<record><leader>{marc['leader']}</leader>{''.join([*control_fields, *data_fields])}</record>"


def answers(*batches):
    """Build lookup response rows, numbered from 1, from {identifier: record or None} dicts."""
    responses = [response for batch in batches for response in batch.items()]
    return [
        {
            "response_id": n,
            "identifier": key,
            "body": to_marcxml(marc) if marc else "<diagnostics/>",
        }
        for n, (key, marc) in enumerate(responses, start=1)
    ]


def make_catalog_tables(*bibs):
    """Build catalog tables where each bib has one pending, barcoded item with the same id."""
    bib_ids = [bib["bib_id"] for bib in bibs]
    return {
        "bib_text": list(bibs),
        "bib_mfhd": [{"bib_id": bib_id, "mfhd_id": bib_id} for bib_id in bib_ids],
        "mfhd_master": [{"mfhd_id": bib_id} for bib_id in bib_ids],
        "mfhd_item": [{"item_id": bib_id, "mfhd_id": bib_id} for bib_id in bib_ids],
        "item_status": [{"item_id": bib_id} for bib_id in bib_ids],
        "item_barcode": [{"item_id": bib_id} for bib_id in bib_ids],
        "shelf_location": [
            {"location_id": 1, "location_code": "main", "location_name": "Main"}
        ],
        "report_profiles": [{"profile": "english"}],
    }


def write_extract(output_dir, **tables):
    """Write a Parquet extract and return its path. Omitted tables are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        rows = [DEFAULTS.get(name, {}) | row for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def plain(value):
    """Normalize a value for comparison: convert nested values to tuples and round floats."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return round(value, 7) if isinstance(value, float) else value


def bag(rows, *columns):
    """Collect a DataFrame into a multiset of rows for order-independent comparison."""
    return Counter(map(plain, rows.select(*columns or "*").collect()))


def assert_rows(result_df, *rows):
    assert bag(result_df) == Counter(map(plain, rows))


def count_rows_per_task(rows):
    """Return the row count of each non-empty partition in a DataFrame's final stage."""
    return [
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert bag(result_df) == Counter(map(plain, rows))


def get_final_plan(rows):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_files_under(directory):
    """Read all files under a directory recursively and return their bytes by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}
