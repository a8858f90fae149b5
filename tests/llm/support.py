"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfready.llm.tables import SCHEMAS
from shelfready.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "one two",
    "Tie tie TIE tie tie tie",
    "it's  they'll   we'D 'em ''s \n\n  end  ",
    "no\xa0break em \x85next \x1c\x1f\x00 x \xa0 y",
    "Ärger, ÀÉÎ. ×, ÷. straße İ ǅ J̌ é, ΟΔΟΣ.",
    "日本語のテキスト 한국어 العربية 🙂🙂 👩‍👩‍👧 ½²٣ 1234567, 3.14",
    "<|endoftext|> a<|startoftext|>b #*$%&|<> ,.,. a,b.c",
    "line\nline\nline \n\n \nline\r\nline",
    "z" * 30_000,
    " ".join(f"w{n % 997} x{n % 13}." for n in range(150_000)),
]

# Includes duplicate rows, one ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (6, "one two"), (6, "another text")]
EDGE_CASE_ROWS += [(None, "no id"), (None, None)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "carried doc draw rate size key key_hash hash_1 text_hash keep line lines count kept score word"
    " bits bucket component_id n_copies token_ids"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words):
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return " ".join(f"{rng.getrandbits(40):x}" for _ in range(n_words))


def corpus(spark, rows, schema="doc_id long, text string", n_partitions=3):
    """Build a repartitioned DataFrame with extra columns to expose name collisions in operators."""
    docs = create_small_table(spark, schema, rows).repartition(n_partitions)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def stored(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus(data_dir, **tables):
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def fetch_sql_rows(data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.execute(query).fetchall()
