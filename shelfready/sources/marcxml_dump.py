"""Read and write bulk MARCXML dumps: collection files with many records each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.functions.marcxml import to_xml_row, parse_record_strict

_COLLECTION_ROOT_TAG = 'collection xmlns="http://www.loc.gov/MARC21/slim"'

# Content allowed between records: whitespace, declarations, comments and collection tags.
_IGNORABLE_XML_PATTERN = r"(?s)\A(?:[\s\x{FEFF}]|<\?.*?\?>|<!--.*?-->|</?(?:[\w.-]+:)?collection\b[^>]*>)*+\z"


def write_dump(records: DataFrame, path: str) -> None:
    """Write each non-null ``marc`` into well-formed collection files, one file per task."""
    xml_rows = (
        records.where("marc IS NOT NULL")
        .select(to_xml_row("marc").alias("row"))
        .select("row.*")
    )
    xml_rows.write.xml(path, rowTag="record", rootTag=_COLLECTION_ROOT_TAG)


def read_dump(spark: SparkSession, path: str, record_tag: str = "record") -> DataFrame:
    """Read a dump's records into the ``marc`` column. Malformed content fails the job.

    Files are split on record start tags, so even a single large file is read in parallel. Include
    the namespace prefix in ``record_tag`` if there is one, e.g. ``marc:record``.
    """
    start_tag = f"<{record_tag}"
    end_tag = f"</{record_tag}>"
    chunk = F.col("value")
    has_valid_suffix = F.substring_index(chunk, end_tag, -1).rlike(
        _IGNORABLE_XML_PATTERN
    )
    trimmed_chunk = F.concat(F.substring_index(chunk, end_tag, 1), F.lit(end_tag))
    element = F.concat(
        F.lit(start_tag), F.when(has_valid_suffix, trimmed_chunk).otherwise(chunk)
    )
    chunks = spark.read.schema("value string").text(path, lineSep=start_tag)
    elements = chunks.where(chunk.contains(end_tag) | ~has_valid_suffix).select(
        element.alias("xml")
    )
    return parse_record_strict(elements, "xml")
