"""Predefined jobs, each of which applies one operator to an entire corpus table.

For jobs that take an output ``path``, the default is a new path in the shared directory.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import new_shared_path, repartition_if_small
from shelfready.llm import (
    byte_bpe,
    fill_in_middle,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    periodic_runs,
    quality,
    token_store,
    toxicity,
)
from shelfready.llm.tables import read_table, get_tokenizer_path
from shelfready.llm.text_encoder import TextEncoder
from shelfready.sources.files import Folder

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return hashes of both results."""
    vocabulary = byte_bpe.Vocabulary.read(
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.encode(
        _read_documents(spark, data_dir), vocabulary, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 3,
    threshold: Fraction = Fraction(85, 100),
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    config = near_duplicates.SimilarityConfig(shingle_words, threshold)
    return near_duplicates.find_duplicate_groups(
        _read_documents(spark, data_dir), config
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the quality ledger and evaluate each document against the base and standard policies."""
    ledger = quality.write_ledger(
        _read_documents(spark, data_dir), path or new_shared_path(spark)
    )
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality.BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def quality_ablations(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compute each quality rule's impact from the ledger at ``path``, creating it if missing."""
    path = path or new_shared_path(spark)
    if not Folder(spark, path).exists():
        quality.write_ledger(_read_documents(spark, data_dir), path)
    return quality.compute_ablations(spark.read.parquet(path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained with 20% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    scores = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scores.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels for ``docs``, holding out 20% for testing."""
    return toxicity.train(
        docs, read_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; report dropped line counts and output text hashes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: dict[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents so that each source has its target share of the text.

    Shares are proportional to ``weights`` if given, otherwise to source size raised to ``exponent``.
    """
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(
        docs, mixing.compute_sampling_rates(docs, weights, exponent, epochs), seed
    )


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    k: int = 20,
    every: int = 20,
) -> DataFrame:
    """Index all embeddings and find ``k`` nearest neighbours for each ID divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, path or new_shared_path(spark))
    return neighbours.search(index, vectors.where(F.col("vec_id") % every == 0), k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = html_extraction.extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def stored_token_report(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write the documents to a token store, read it back, and report offsets and checksums."""
    path = path or new_shared_path(spark)
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    token_store.write(read_table(spark, data_dir, "documents"), path, encoder, end_id)
    return token_store.read(spark, path, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using profiles trained with 25% of documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
    capacity: int = packing.DEFAULT_CAPACITY,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences using best-fit bin packing."""
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return packing.pack(
        _read_documents(spark, data_dir), encoder, end_id, capacity, seed
    )


def packing_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
    capacity: int = packing.DEFAULT_CAPACITY,
    seed: int = 0,
) -> DataFrame:
    """Pack the documents and report each chunk's checksum, sequence and position within it."""
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return packing.layout(
        _read_documents(spark, data_dir), encoder, end_id, capacity, seed
    )


def packing_summary(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = packing.DEFAULT_CAPACITY,
) -> DataFrame:
    """Report the number of packed sequences, its lower bound, and the unused capacity."""
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return packing.summarize_packing(
        packing.cut(_read_documents(spark, data_dir), encoder, 0, capacity), capacity
    )


def infilling_examples(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    percent: int = 90,
    unit: str = "code_point",
) -> DataFrame:
    """Convert ``percent`` percent of the documents to fill-in-the-middle (FIM) training examples."""
    config = fill_in_middle.InfillingConfig(seed, percent, unit=unit)
    return fill_in_middle.apply_fim(_read_documents(spark, data_dir), config)


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and reverse the FIM transformation, and return hashes of both texts per document."""
    hash_cols = {
        "output_sha256": F.sha2("text", 256),
        "restored_sha256": F.sha2(fill_in_middle.restore_text(), 256),
    }
    examples = infilling_examples(spark, data_dir).withColumnRenamed("n_units", "n")
    return examples.withColumns(hash_cols).drop("text")


def collapsed_repetitions(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 24,
    min_periods: int = 3,
    keep_layout: bool = False,
) -> DataFrame:
    """Find runs of repeated text in each document and collapse each run to its first period."""
    config = periodic_runs.RepetitionConfig(min_words, min_periods)
    return periodic_runs.collapse_runs(
        _read_documents(spark, data_dir), config, keep_layout
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
