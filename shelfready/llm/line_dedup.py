"""Cross-document line deduplication using only DataFrame functions.

Only each line's hash and position are shuffled. Rows are range-partitioned by hash and sorted by
document and position, so each key's first occurrence is read first. The result is a compressed
bitmap per document, which can be stored or applied to the text in a separate step.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.operators.skew import skew_safe_join

# A key is hot if it covers over 1/100,000 of the sampled lines, which bounds the number of hot
# keys. Hot keys are salted to spread them across range partitions. These values never affect results.
_MAX_HOT_KEYS = 100_000
_HOT_KEY_SALT_BUCKETS = 4096
_LINE_SAMPLING_INTERVAL = 64

_LINE_KEY_COLUMNS = ["hash_1", "hash_2"]
_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return a ``keep`` bitmap for each distinct ``doc_id`` and ``text_hash`` with lines to drop.

    Lines are split on ``\\n``. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lowercased; keys are compared by 128-bit hash. A key of at least ``min_chars`` code points that
    occurs in at least ``min_docs`` documents is kept only in the one with the largest ``doc_id``,
    which retains every occurrence. Rows sharing an id count as one document. Rows with a null id
    are not counted and keep all their lines.

    ``keep`` has one bit per line in 64-bit words and is run-length encoded: each entry represents
    ``n_full`` words of kept lines followed by the word ``bits``. Lines past the last word are kept.
    """
    lines = materialize(_extract_line_keys(docs, min_chars))
    occurrences = _with_first_occurrence(_salt_hot_keys(lines))
    is_duplicate = (F.col("n_docs") >= min_docs) & (F.col("doc_id") != F.col("owner"))
    occurrences = materialize(occurrences.where(F.col("hot") | is_duplicate))

    # One row per hot key. Summing is safe because a document's lines with one key share a salt.
    hot_key_totals = (
        occurrences.where("hot AND previous IS NULL")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.max("owner").alias("top_owner"), F.sum("n_docs").alias("all_docs"))
    )
    merged = occurrences.join(
        F.broadcast(hot_key_totals), _LINE_KEY_COLUMNS, "left"
    ).withColumns(
        {
            "owner": F.coalesce("top_owner", "owner"),
            "n_docs": F.coalesce("all_docs", "n_docs"),
        }
    )
    return _encode_bitmaps(merged.where(is_duplicate))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its kept lines, adding the original ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line. Existing ``n_lines`` and ``n_dropped`` columns
    are replaced; all other columns are preserved.
    """
    fields = docs.drop("n_lines", "n_dropped").columns
    packed = docs.select("doc_id", _text_hash(), F.struct("*").alias("doc"))
    keep_flags = """flatten(transform(keep, word -> concat(
        array_repeat(true, 64 * word.n_full),
        transform(sequence(0, 63), place -> getbit(word.bits, place) = 1)
    )))"""
    kept_lines = f"zip_with(split(doc.text, '\\n'), {keep_flags}, (line, on) -> if(NOT on, null, line))"
    n_dropped = "aggregate(keep, 0L, (n, word) -> n + bit_count(~word.bits))"
    text = F.expr(
        f"if(keep IS NULL, coalesce(doc.text, ''), concat_ws('\\n', {kept_lines}))"
    )
    return skew_safe_join(packed, bitmaps, _DOC_KEY_COLUMNS, "left").select(
        *(
            (text if name == "text" else F.col("doc")[name]).alias(name)
            for name in fields
        ),
        F.expr("bigint(size(split(coalesce(doc.text, ''), '\\n'))) AS n_lines"),
        F.expr(f"zeroifnull({n_dropped}) AS n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Find repeated lines with :func:`build_keep_bitmaps` and drop them with :func:`apply_bitmaps`.

    Empty input produces an empty DataFrame.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    split_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", _text_hash(), F.split("text", "\n").alias("lines")
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    key = F.when(
        F.octet_length("line") == F.length("line"), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    return (
        split_docs.select(
            *_DOC_KEY_COLUMNS, F.posexplode("lines").alias("position", "line")
        )
        .where(F.length(trimmed) >= min_chars)
        .withColumn("key", key)
        .selectExpr(
            "xxhash64(key) AS hash_1",
            "xxhash64(1, key) AS hash_2",
            *_DOC_KEY_COLUMNS,
            "position",
        )
    )


def _salt_hot_keys(lines: DataFrame) -> DataFrame:
    """Flag ``hot`` keys and add the salt column ``lane``, which is 0 for all other keys."""
    sampled = lines.where(
        F.xxhash64(*_DOC_KEY_COLUMNS, "position") % _LINE_SAMPLING_INTERVAL == 0
    )
    sampled = materialize(sampled.select(*_LINE_KEY_COLUMNS))
    hot_keys = (
        sampled.groupBy(*_LINE_KEY_COLUMNS)
        .count()
        .where(F.col("count") > max(2, sampled.count() / _MAX_HOT_KEYS))
        .select(*_LINE_KEY_COLUMNS, F.lit(True).alias("hot"))
    )
    return lines.join(F.broadcast(hot_keys), _LINE_KEY_COLUMNS, "left").withColumns(
        {
            "hot": F.col("hot").isNotNull(),
            "lane": F.expr(f"if(hot, pmod(hash(doc_id), {_HOT_KEY_SALT_BUCKETS}), 0)"),
        }
    )


def _with_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add ``owner`` (largest id), ``n_docs`` and ``previous`` (prior row's id) per salted key.

    The windows reuse the sorted range partitions, so they need no additional shuffle or sort.
    """
    salted_key = [*_LINE_KEY_COLUMNS, "lane"]
    order = [F.desc("doc_id"), "position"]
    window = Window.partitionBy(*salted_key).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.repartitionByRange(*salted_key)
        .sortWithinPartitions(*salted_key, *order)
        .select(
            "*",
            F.first("doc_id").over(unbounded_window).alias("owner"),
            F.lag("doc_id").over(window).alias("previous"),
        )
        .withColumn(
            "n_docs",
            F.count_if(F.expr("NOT doc_id <=> previous")).over(unbounded_window),
        )
    )


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    words = dropped_lines.groupBy(
        *_DOC_KEY_COLUMNS, F.shiftright("position", 6).alias("number")
    ).agg(F.expr("~bit_or(shiftleft(1L, position & 63)) AS bits"))
    words_by_doc = words.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.expr("sort_array(collect_list((number, bits))) AS words")
    )
    encoded = """transform(words, (word, i) -> named_struct(
        'n_full', word.number - coalesce(get(words, i - 1).number, -1) - 1, 'bits', word.bits
    ))"""
    return words_by_doc.selectExpr(*_DOC_KEY_COLUMNS, f"{encoded} AS keep")
