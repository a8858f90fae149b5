"""Corpus tables, each stored as ``<table>.parquet`` in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [column.split()[0] for column in SCHEMAS[table].split(", ")]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and select the columns listed in ``SCHEMAS``, all of which must exist."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(column_names(table))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass tokenizer_dir, or set TOKENIZER_DIR")
    return Path(directory, filename)
