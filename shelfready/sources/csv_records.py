"""Splittable reader for multiline CSV files, with one task per input split.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts
inside a quoted field. However, each line either preserves, toggles or resets the quote state, and
so does any sequence of lines. Each split is therefore evaluated for both initial states, and one
summary row per split determines which state applies.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.operators.skew import skew_safe_join
from shelfready.sources.files import get_scan_position

MAX_RECORD_BYTES = 1 << 20

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTED_FIELD_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX_PATTERN}\z'

_SPLIT_KEY = ["file", "split"]
_RECORD_KEY = ["file", "record"]


def has_unclosed_quote(text: Column) -> Column:
    """Return whether ``text``, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def assemble_records(scan: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Assemble the lines of a text scan into CSV records with ``place`` (position) and ``text``.

    The scan's ``lineSep`` must be a line feed. A record ends at an unquoted LF, CRLF or CR; quoted
    line breaks are preserved. Blank lines are skipped. If a quote is not closed within its file or
    within ``max_bytes``, the record is treated as malformed and its lines are returned separately.
    """
    lines = materialize(_with_record_numbers(_split_lines_with_quote_state(scan)))
    malformed_records = (
        lines.groupBy(*_RECORD_KEY)
        .agg(
            F.expr(
                f"every(is_open) OR sum(octet_length(line)) > {max_bytes} AS is_slip"
            )
        )
        .where("is_slip")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line"))).line, ""
    )
    return (
        skew_safe_join(lines, malformed_records, _RECORD_KEY, "left")
        .groupBy(*_RECORD_KEY, F.expr("if(is_slip, place, null) AS own_place"))
        .agg(F.min("place").alias("place"), record_text.alias("text"))
        .select("place", F.regexp_replace("text", r"(?:\r\n?|\n)\z", "").alias("text"))
        .where(F.col("text").rlike(r"\S"))
    )


def _split_lines_with_quote_state(scan: DataFrame) -> DataFrame:
    """Split the scan into lines, keeping line endings, and compute each line's quote state.

    ``is_open`` is true if the line ends inside quotes, assuming it starts outside them. ``settles``
    is true if the final state is independent of the initial state.
    """
    lines_with_endings = F.split(F.concat("value", F.lit("\n")), r"(?<=\r)(?!\n)")
    is_open, stays_open = (
        has_unclosed_quote(F.concat(F.lit(prefix), "line")) for prefix in ("", '"')
    )
    return scan.select("_metadata", F.explode(lines_with_endings).alias("line")).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        get_scan_position().alias("place"),
        "line",
        is_open.alias("is_open"),
        (is_open == stays_open).alias("settles"),
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Resolve ``is_open`` across splits and add ``record``, a zero-based record index per file."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place.row_id")
    file_window = Window.partitionBy("file").orderBy("split")
    record_end_counts = {
        "ends_from_outside": F.count_if(~F.col("is_open")).over(split_window),
        "ends_from_inside": F.count_if(F.col("is_open") != F.col("settles")).over(
            split_window
        ),
    }
    lines = materialize(
        _accumulate_quote_state(lines, split_window).withColumns(record_end_counts)
    )

    running_end_count = F.expr("if(starts_open, ends_from_inside, ends_from_outside)")
    state_columns = "is_open", "settles", *record_end_counts
    final_state = (F.max_by(name, "place.row_id").alias(name) for name in state_columns)
    initial_states = (
        _accumulate_quote_state(
            lines.groupBy(*_SPLIT_KEY).agg(*final_state), file_window
        )
        .withColumn("starts_open", F.lag("is_open", default=False).over(file_window))
        .withColumn(
            "n_before", F.sum(running_end_count).over(file_window) - running_end_count
        )
        .select(*_SPLIT_KEY, "starts_open", "n_before")
    )
    return (
        lines.join(initial_states, _SPLIT_KEY)
        .withColumn("is_open", F.expr("is_open != (starts_open AND NOT settles)"))
        .withColumn(
            "record", F.col("n_before") + running_end_count - F.expr("int(NOT is_open)")
        )
        .select(*_RECORD_KEY, "place", "line", "is_open")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``is_open`` and ``settles`` with their cumulative values over ``window``."""
    toggle = F.col("is_open").cast("int")
    toggles_before_reset = F.when(F.col("settles"), F.col("n_flips") - toggle)
    return (
        transitions.withColumn("n_flips", F.sum(toggle).over(window))
        .withColumn("n_void", F.max(toggles_before_reset).over(window))
        .withColumn("is_open", F.expr("(n_flips - zeroifnull(n_void)) % 2 = 1"))
        .withColumn("settles", F.isnotnull("n_void"))
        .drop("n_flips", "n_void")
    )
