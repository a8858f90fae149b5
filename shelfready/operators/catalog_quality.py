"""Data quality checks for the local catalog: records, ISBNs, duplicates and broken links."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions import isbn, marc
from shelfready.functions.copy_rules import DOCUMENTED_SUBJECT_TAGS, is_literary
from shelfready.functions.evaluation import with_pushdown_barrier
from shelfready.functions.text import first_token, null_if_empty, repair_utf8
from shelfready.operators.skew import possibly_among, skew_safe_join
from shelfready.operators.waiting import (
    NO_CALL_NUMBER,
    in_process,
    lacks_902,
    get_waiting_bibs,
)
from shelfready.sources.tables import Tables

# Referential integrity checks: check name -> (source table, key column, referenced table).
LINK_CHECKS = {
    "link_without_bib": ("bib_mfhd", "bib_id", "bib_text"),
    "link_without_mfhd": ("bib_mfhd", "mfhd_id", "mfhd_master"),
    "bib_without_link": ("bib_text", "bib_id", "bib_mfhd"),
    "mfhd_without_location": ("mfhd_master", "location_id", "shelf_location"),
    "item_without_mfhd": ("mfhd_item", "mfhd_id", "mfhd_master"),
    "item_without_status": ("mfhd_item", "item_id", "item_status"),
    "item_without_barcode": ("mfhd_item", "item_id", "item_barcode"),
    "status_without_item": ("item_status", "item_id", "mfhd_item"),
    "barcode_without_item": ("item_barcode", "item_id", "mfhd_item"),
    "order_without_bib": ("order_line", "bib_id", "bib_text"),
}
REPEATED_LINK = "repeated_link"


def extract_local_fields(bib_text: DataFrame) -> DataFrame:
    """Extract the local MARC fields and subfields that the backlog reports rely on."""
    return bib_text.select(
        "bib_id",
        marc.first_subfield("marc", "902", "a").alias("f902a"),
        marc.first_subfield("marc", "904", "e").alias("f904e"),
        marc.tag_text("marc", "008").alias("text008"),
        marc.tag_text("marc", "904").alias("text904"),
        marc.publication_place("marc").alias("place"),
    )


def repair_titles(bib_text: DataFrame) -> DataFrame:
    """Repair invalid UTF-8 in each brief title and report the number of bytes removed."""
    return bib_text.withColumn("title", repair_utf8("title_brief")).selectExpr(
        "bib_id",
        "title",
        "length(title) AS n_chars",
        "zeroifnull(octet_length(title_brief)) - octet_length(title) AS bytes_lost",
    )


def precheck_subjects(tables: Tables) -> DataFrame:
    """Check whether each waiting title's local record has a subject or is literature."""
    bibs = get_waiting_bibs(
        tables,
        has_subject=marc.has_field("marc", DOCUMENTED_SUBJECT_TAGS),
        lit=null_if_empty(
            marc.slice_fixed_field(marc.first_control("marc", "008"), 33)
        ),
    )
    passes = F.col("has_subject") | is_literary("lit")
    return bibs.select(
        "bib_id", "n_items", "has_subject", "lit", passes.alias("passes")
    )


def with_isbn_validation(bib_text: DataFrame) -> DataFrame:
    """Add ``isbn_state``, ``isbn13`` and ``needs_repair``.

    ``needs_repair`` flags valid ISBNs whose normalized form differs from what a lookup sends.
    """
    is_valid = F.expr("isbn_state = 'valid'")
    derived_columns = with_pushdown_barrier(
        isbn13=F.when(is_valid, isbn.to_isbn13("number")),
        needs_repair=is_valid & ~F.col("number").eqNullSafe(first_token("isbn")),
    )
    return (
        bib_text.withColumn("number", isbn.normalize_isbn("isbn"))
        .withColumn("isbn_state", isbn.isbn_state("isbn", "number"))
        .select(*bib_text.columns, "isbn_state", derived_columns)
    )


def find_shared_isbns(bib_text: DataFrame) -> DataFrame:
    """Find valid ISBNs on multiple bibs, with bib ids and distinct language and title counts."""
    bibs = with_isbn_validation(bib_text).where("isbn13 IS NOT NULL")
    bibs = materialize(bibs.select("isbn13", "bib_id", "language_code", "title_brief"))
    shared_isbns = bibs.groupBy("isbn13").count().where("`count` > 1")
    bibs = skew_safe_join(bibs, shared_isbns, "isbn13", "left_semi")
    return (
        bibs.groupBy("isbn13")
        .agg(
            F.count("*").alias("n_bibs"),
            F.sort_array(F.collect_list("bib_id")).alias("bib_ids"),
        )
        .join(
            _count_distinct_per_isbn(
                bibs, null_if_empty("language_code"), "n_languages"
            ),
            "isbn13",
        )
        .join(
            _count_distinct_per_isbn(bibs, F.col("title_brief"), "n_titles"), "isbn13"
        )
    )


def _count_distinct_per_isbn(
    bibs: DataFrame, column: Column, output_name: str
) -> DataFrame:
    """Count distinct non-null values per ISBN without collecting them in a single task."""
    distinct_values = bibs.select("isbn13", column.alias("value")).distinct()
    return distinct_values.groupBy("isbn13").agg(F.count("value").alias(output_name))


def find_unqueried_repaired_isbns(tables: Tables) -> DataFrame:
    """Find valid ISBNs of waiting titles that need repair and were never queried in clean form."""
    repairable_tables = tables.replace(
        bib_text=with_isbn_validation(tables.bib_text).where("needs_repair")
    )
    repaired_isbns = (
        get_waiting_bibs(repairable_tables, isbn13=F.col("isbn13"))
        .groupBy("isbn13")
        .agg(F.count("*").alias("n_bibs"), F.min("bib_id").alias("first_bib_id"))
    )
    queried_isbns = tables.lookup_responses.where("id_kind = 'isbn'").selectExpr(
        "identifier AS isbn"
    )
    queried_clean_isbns = (
        with_isbn_validation(queried_isbns.distinct())
        .where("NOT needs_repair")
        .select("isbn13")
    )
    return repaired_isbns.join(queried_clean_isbns.distinct(), "isbn13", "left_anti")


def find_catalogued_duplicates(tables: Tables) -> DataFrame:
    """Find waiting bibs that share an ISBN with another bib that is already shelved.

    To avoid a pairwise self-join, only the two lowest shelved bibs per ISBN are kept. Two are
    enough because a waiting bib can be at most one of them.
    """
    call_numbers = (
        tables.bib_mfhd.join(
            tables.mfhd_master.where("trim(normalized_call_no) != ''"), "mfhd_id"
        )
        .groupBy("bib_id")
        .agg(F.min_by("normalized_call_no", "mfhd_id").alias("call_no"))
    )
    bibs = materialize(
        with_isbn_validation(tables.bib_text)
        .where("isbn13 IS NOT NULL")
        .select("bib_id", "isbn13")
        .join(call_numbers, "bib_id", "left")
        .join(get_waiting_bibs(tables).select("bib_id", "n_items"), "bib_id", "left")
    )
    shelved_bibs = bibs.where("call_no IS NOT NULL").selectExpr(
        "isbn13", "(bib_id, call_no) AS twin"
    )
    lowest_bibs = shelved_bibs.groupBy("isbn13").agg(F.min("twin").alias("lowest"))
    shelved_by_isbn = (
        skew_safe_join(shelved_bibs, lowest_bibs, "isbn13")
        .groupBy("isbn13", "lowest")
        .agg(
            F.count("*").alias("n_shelved"),
            F.expr("min(twin) FILTER (WHERE twin > lowest) AS runner_up"),
        )
    )
    return (
        skew_safe_join(bibs.where("n_items IS NOT NULL"), shelved_by_isbn, "isbn13")
        .withColumn("twin", F.expr("if(lowest.bib_id = bib_id, runner_up, lowest)"))
        .where("twin IS NOT NULL")
        .selectExpr(
            "bib_id",
            "isbn13",
            "n_items",
            "n_shelved - if(call_no IS NULL, 0, 1) AS n_twins",
            "twin.bib_id AS twin_bib_id",
            "twin.call_no",
        )
    )


def count_by_waiting_signals(tables: Tables) -> DataFrame:
    """Count items by location and the ``in_process``, ``no_call_number`` and ``no_902`` flags."""
    bibs = tables.bib_text.select("bib_id", lacks_902().alias("no_902"))
    mfhd_flags = (
        tables.bib_mfhd.join(bibs, "bib_id")
        .groupBy("mfhd_id")
        .agg(F.bool_or("no_902").alias("no_902"))
        .join(tables.mfhd_master, "mfhd_id")
        .selectExpr(
            "mfhd_id", "location_id", f"{NO_CALL_NUMBER} AS no_call_number", "no_902"
        )
    )
    in_process_items = in_process(tables.item_status).selectExpr(
        "item_id", "true AS in_process"
    )
    return (
        tables.mfhd_item.join(in_process_items.distinct(), "item_id", "left")
        .fillna({"in_process": False})
        .transform(skew_safe_join, mfhd_flags, "mfhd_id")
        .groupBy("location_id", "in_process", "no_call_number", "no_902")
        .agg(
            F.count("*").alias("n_items"), F.min("create_date").alias("oldest_created")
        )
    )


def find_broken_links(tables: Tables) -> DataFrame:
    """Return integrity violations: ``check_name``, the row as JSON, and its count ``n_rows``."""

    def format_violations(
        check_name: str, rows: DataFrame, columns: str = "*", count_expr: str = "1L"
    ) -> DataFrame:
        json_expr = f"to_json(struct({columns})) AS offending_row"
        return rows.selectExpr(
            f"'{check_name}' AS check_name", json_expr, f"{count_expr} AS n_rows"
        )

    duplicate_links = (
        tables.bib_mfhd.groupBy("bib_id", "mfhd_id").count().where("`count` > 1")
    )
    violations = [
        format_violations(
            REPEATED_LINK, duplicate_links, "bib_id, mfhd_id", "`count` - 1"
        )
    ]
    for check_name, (table_name, key, referenced_table) in LINK_CHECKS.items():
        rows, referenced_keys = (
            getattr(tables, table_name),
            getattr(tables, referenced_table).select(key).distinct(),
        )
        if "marc" in rows.columns:
            # Anti-join the keys alone first, so that few full MARC records are shuffled.
            orphan_keys = materialize(
                rows.select(key).join(referenced_keys, key, "left_anti")
            )
            rows = possibly_among(rows, orphan_keys, [key])
        violations.append(
            format_violations(
                check_name, skew_safe_join(rows, referenced_keys, key, "left_anti")
            )
        )
    return reduce(DataFrame.union, violations)


def summarize_integrity_checks(tables: Tables, violations: DataFrame) -> DataFrame:
    """Return the number of checked rows and failing rows for each integrity check."""
    checks_by_table = {"bib_mfhd": [REPEATED_LINK]}
    for check_name, (table_name, _, _) in LINK_CHECKS.items():
        checks_by_table.setdefault(table_name, []).append(check_name)
    row_counts = (
        getattr(tables, table_name)
        .agg(F.count("*").alias("n_checked"))
        .select(F.explode(F.lit(check_names)).alias("check_name"), "n_checked")
        for table_name, check_names in checks_by_table.items()
    )
    violation_counts = violations.groupBy("check_name").agg(
        F.sum("n_rows").alias("n_bad")
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(violation_counts, "check_name", "left")
        .fillna(0)
    )
