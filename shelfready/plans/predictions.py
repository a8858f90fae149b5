"""Jobs that train a model on a subset of the data and score the full dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfready.models.call_number_class import predict_classes
from shelfready.models.duplicates import predict_duplicates
from shelfready.models.member_copy import predict_member_copy
from shelfready.models.title_language import predict_languages
from shelfready.settings import RUN_DATE
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace


def member_copy_predictor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each waiting title's probability of member copy, to prioritize limited lookups."""
    tables = Tables(spark, data_dir)
    cache_df = Workspace(spark, work_dir).read_cache(tables)
    return predict_member_copy(tables.replace(lookup_cache=cache_df), run_date)


def language_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's language, to route bibs with a missing or suspect language code."""
    return predict_languages(Tables(spark, data_dir).bib_text)


def call_number_class_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A main class letter for union records that have subjects but perhaps no call number."""
    return predict_classes(Tables(spark, data_dir).lookup_responses)


def duplicate_bib_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bib records that likely describe the same edition, without using ISBNs."""
    return predict_duplicates(Tables(spark, data_dir).bib_text)
