"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet on shared storage
and read back as the next stage's ``docs``, so losing an executor never recomputes an earlier
stage. Every stage except the last returns only the columns of the ``documents`` table. Handling of
nulls, duplicate rows and long texts is defined by each stage's underlying operator. Empty input
produces empty output.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import new_shared_path
from shelfready.llm import byte_bpe, jobs, line_dedup, mixing, near_duplicates, toxicity
from shelfready.llm.tables import column_names, read_table, get_tokenizer_path

_COLUMNS = column_names("documents")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Empty documents are kept."""
    return toxicity.drop_toxic(
        docs.select(_COLUMNS), jobs.toxicity_model(spark, docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in three or more documents and recompute ``n_chars``.

    Each such line is kept in one document. Documents left blank by line removal are dropped.
    Documents with null text are kept, with the text replaced by an empty string.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs.select(_COLUMNS))
    became_blank = (F.col("n_dropped") > 0) & (
        F.btrim("text", F.lit(string.whitespace)) == ""
    )
    with_length_df = deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.where(~became_blank).select(_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return near_duplicates.drop_near_duplicates(docs.select(_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size."""
    rates = mixing.compute_sampling_rates(docs, exponent=0.5)
    return mixing.mix(docs.select(_COLUMNS), rates).select(_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE ``token_ids``, token count and SHA-256 of decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(jobs.BYTE_VOCABULARY))
    return byte_bpe.encode(docs, vocabulary, with_decoded=True).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the ``sf_dir`` directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_shared_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
