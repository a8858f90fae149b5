"""Reports on the quality of union catalog records and how well they match the waiting titles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions import copy_rules, marc
from shelfready.functions.copy_rules import MEMBER, NOT_MEMBER, passes_general_rule
from shelfready.functions.text import strip_trailing
from shelfready.operators.responses import current, get_records_for_isbns
from shelfready.operators.skew import skew_safe_join, top_per_group
from shelfready.operators.waiting import get_waiting_bibs
from shelfready.sources.tables import Tables

# Fields a cataloguer compares to confirm a match: 008 positions, and subfields by tags and code.
_COMPARED_POSITIONS = {"date": (7, 10), "place": (15, 17)}
_COMPARED_SUBFIELDS = {
    "title": (("245",), "a"),
    "edition": (("250",), "a"),
    "publisher": (("260", "264"), "b"),
    "extent": (("300",), "a"),
}
_COMPARED_FIELDS = (*_COMPARED_POSITIONS, *_COMPARED_SUBFIELDS)

# Under cataloguing rules, a subfield's trailing punctuation depends on the next subfield.
_TRAILING_PUNCTUATION = " /:;,."

_LOCAL_TAGS = "9XX"


def compute_vendor_yield(tables: Tables) -> DataFrame:
    """Count each vendor's waiting titles and how many have an ISBN, a record and member copy."""
    orders = tables.order_line.where("vendor_code IS NOT NULL").select(
        "vendor_code", "bib_id"
    )
    title_counts = materialize(
        skew_safe_join(
            orders.distinct(),
            get_waiting_bibs(tables).select("bib_id", "isbn"),
            "bib_id",
        )
        .groupBy("vendor_code", "isbn")
        .agg(F.count("*").alias("n"))
    )
    records = get_records_for_isbns(
        tables.lookup_responses, title_counts, "guess_general"
    )
    metric_predicates = {
        "n_bibs": "true",
        "n_with_isbn": "isbn IS NOT NULL",
        "n_found": "guess_general IS NOT NULL",
        "n_member": f"guess_general = '{MEMBER}'",
    }
    return (
        title_counts.join(records, "isbn", "left")
        .groupBy("vendor_code")
        .agg(
            *(
                F.expr(f"sum(if({predicate}, n, 0)) AS {name}")
                for name, predicate in metric_predicates.items()
            )
        )
        .withColumn("member_share", F.expr("n_member / n_bibs"))
    )


def compare_languages(tables: Tables) -> DataFrame:
    """Count waiting titles by local catalog language and union record language."""
    title_counts = _count_titles_by_language_and_isbn(tables)
    records = get_records_for_isbns(tables.lookup_responses, title_counts, "lang")
    language_total = F.sum("n_bibs").over(Window.partitionBy("language_code"))
    return (
        title_counts.join(records, "isbn")
        .groupBy("language_code", "lang")
        .agg(F.sum("n_bibs").alias("n_bibs"))
        .withColumn("share", F.col("n_bibs") / language_total)
        .withColumn("agrees", F.expr("language_code <=> lang AND lang != ''"))
    )


def get_top_headings(tables: Tables, top_n: int) -> DataFrame:
    """Return the ``top_n`` topical headings per language, ranked by number of waiting titles."""
    title_counts = _count_titles_by_language_and_isbn(tables).where(
        "language_code != ''"
    )
    topics = marc.subfield_values("marc", "650", "a", ind2="0")
    headings = F.array_distinct(
        F.transform(topics, lambda topic: strip_trailing(topic, " ."))
    )
    heading_counts = (
        get_records_for_isbns(
            tables.lookup_responses, title_counts, headings.alias("headings")
        )
        .select("isbn", F.explode(F.array_remove("headings", "")).alias("heading"))
        .join(title_counts, "isbn")
        .groupBy("language_code", "heading")
        .agg(F.sum("n_bibs").alias("n_bibs"))
    )
    sort_order = [F.desc("n_bibs"), "heading"]
    ranked = top_per_group(
        heading_counts, "language_code", sort_order, top_n, "heading_rank"
    )
    return ranked.select("language_code", "heading_rank", "heading", "n_bibs")


def confirm_matches(tables: Tables) -> DataFrame:
    """Compare each waiting title, field by field, with the union record for its ISBN.

    A comparison is null if either side lacks the field. A match is confirmed if the titles are
    equal and no other field conflicts.
    """
    bibs = get_waiting_bibs(tables, ours=_build_comparison_struct("marc")).select(
        "bib_id", "isbn", "ours"
    )
    bibs = materialize(bibs.where("isbn IS NOT NULL"))
    tags = [tag for tags, _ in _COMPARED_SUBFIELDS.values() for tag in tags]
    union_record_fields = _build_comparison_struct("marc").alias("theirs")
    records = get_records_for_isbns(
        tables.lookup_responses, bibs, "oclcnum", union_record_fields, more_tags=tags
    )
    match_flags = [f"{field}_ok" for field in _COMPARED_FIELDS]
    return _compare_records(bibs, records).select(
        "bib_id", "oclcnum", *match_flags, "confirmed"
    )


def overlays(tables: Tables) -> DataFrame:
    """Return confirmed member copy with its local (9XX) fields replaced by the library's own."""
    extra_columns = {
        "ours": _build_comparison_struct("marc"),
        "our_fields": marc.data_fields("marc", _LOCAL_TAGS),
    }
    bibs = get_waiting_bibs(tables, **extra_columns).select(
        "bib_id", "isbn", *extra_columns
    )
    bibs = materialize(bibs.where("isbn IS NOT NULL"))
    records = get_records_for_isbns(
        tables.lookup_responses,
        bibs,
        "guess_general",
        "oclcnum",
        "marc.leader",
        marc.first_control("marc", "008").alias("f008"),
        marc.data_fields("marc", _LOCAL_TAGS, exclude=True).alias("their_fields"),
        _build_comparison_struct("marc").alias("theirs"),
        more_tags=None,
    ).where(F.col("guess_general") == MEMBER)
    merged_fields_expr = "concat(their_fields, our_fields) AS datafields"
    confirmed_matches = _compare_records(bibs, records).where("confirmed")
    return confirmed_matches.selectExpr(
        "bib_id", "oclcnum", "leader", "f008", merged_fields_expr
    )


def count_weak_copy_reasons(responses: DataFrame) -> DataFrame:
    """Count the current records that fail the general rule, by encoding level and reason."""
    call_number_expr = (
        "CASE WHEN usable_call_number THEN 'usable' WHEN has_call_number THEN 'unusable'"
        " ELSE 'absent' END AS call_number"
    )
    reason_exprs = call_number_expr, "NOT (has_subject OR literary) AS lacks_subject"
    return (
        current(
            responses, "guess_general", "elvi", "electronic", *map(F.expr, reason_exprs)
        )
        .where(F.col("guess_general") == NOT_MEMBER)
        .groupBy("elvi", "call_number", "lacks_subject", "electronic")
        .agg(F.count("*").alias("n_keys"))
    )


def compare_rule_variants(responses: DataFrame) -> DataFrame:
    """Count the current records gained and lost under each proposed change to the general rule."""
    variants = {
        "documented_subjects": passes_general_rule(subject="has_documented_subject"),
        "allow_electronic": passes_general_rule(electronic="false"),
        "any_call_number": passes_general_rule(call_number="has_call_number"),
        "subject_required": passes_general_rule(literary="false"),
    }
    metrics = [
        F.expr(f"""struct(
            '{variant}' AS rule_variant,
            count(*) AS n_records,
            count_if(unchanged) AS n_before,
            count_if({variant}) AS n_after,
            count_if({variant} AND NOT unchanged) AS n_gained,
            count_if(unchanged AND NOT {variant}) AS n_lost)""") for variant in variants
    ]
    has_documented_subject = marc.has_field("marc", copy_rules.DOCUMENTED_SUBJECT_TAGS)
    rule_flags = *copy_rules.extract_rule_flags("marc"), has_documented_subject.alias(
        "has_documented_subject"
    )
    return (
        current(responses, "outcome", *rule_flags)
        .where("outcome = 'record'")
        .withColumns({"unchanged": passes_general_rule(), **variants})
        .agg(F.array(*metrics).alias("figures"))
        .select(F.inline("figures"))
    )


def count_field_usage(tables: Tables) -> DataFrame:
    """Count non-empty values per tag and subfield code in the local and the union records."""
    # Sorting makes equal codes within a record adjacent, so the first occurrence can be flagged.
    # Records can then be counted without an id, and only partial aggregates are shuffled.
    sorted_subfields = """sort_array(flatten(transform(
        filter(marc.datafields, f -> f.subfields IS NOT NULL),
        f -> transform(
            filter(f.subfields, s -> s.value != ''),
            s -> struct((f.tag, s.code) AS name, length(s.value) AS n_chars)))))"""
    flagged_subfields = """transform(used, (u, i) -> struct(
        u.name, u.n_chars, u.name IS DISTINCT FROM get(used, i - 1).name AS is_first))"""
    corpus_total = F.sum("n_opening").over(Window.partitionBy("corpus"))
    summary_columns = F.expr("marc IS NOT NULL AS is_record"), F.expr(
        f"{sorted_subfields} AS used"
    )
    local_records = tables.bib_text.select(
        F.lit("local").alias("corpus"), *summary_columns
    )
    union_records = current(tables.lookup_responses, *summary_columns, more_tags=None)
    return (
        local_records.union(union_records.selectExpr("'union'", "is_record", "used"))
        .where("is_record")
        .selectExpr(
            "corpus", f"posexplode_outer({flagged_subfields}) AS (place, subfield)"
        )
        .groupBy("corpus", F.col("subfield.name").alias("name"))
        .agg(
            F.count("*").alias("n_values"),
            F.count_if("subfield.is_first").alias("n_records"),
            F.max("subfield.n_chars").alias("max_chars"),
            F.expr("count_if(zeroifnull(place) = 0) AS n_opening"),
        )
        .withColumn("share", F.col("n_records") / corpus_total)
        .where("name IS NOT NULL")
        .select("corpus", "name.*", "n_values", "n_records", "share", "max_chars")
    )


def _count_titles_by_language_and_isbn(tables: Tables) -> DataFrame:
    """Pre-aggregate waiting bibs by language and ISBN to avoid join skew from hot ISBNs."""
    bibs_with_isbn = get_waiting_bibs(tables).where("isbn IS NOT NULL")
    return materialize(
        bibs_with_isbn.groupBy("language_code", "isbn").agg(
            F.count("*").alias("n_bibs")
        )
    )


def _build_comparison_struct(record_column: str) -> Column:
    """Build a struct of a record's comparison fields, normalized for equality checks."""
    field_008 = marc.first_control(record_column, "008")
    position_columns = [
        F.when(
            F.length(field_008) > end, marc.slice_fixed_field(field_008, start, end)
        ).alias(field)
        for field, (start, end) in _COMPARED_POSITIONS.items()
    ]
    raw_subfields = {
        field: marc.first_subfield(record_column, *spec)
        for field, spec in _COMPARED_SUBFIELDS.items()
    }
    subfield_columns = [
        strip_trailing(F.lower(value), _TRAILING_PUNCTUATION).alias(field)
        for field, value in raw_subfields.items()
    ]
    return F.struct(*position_columns, *subfield_columns)


def _compare_records(bibs: DataFrame, records: DataFrame) -> DataFrame:
    no_conflict = " AND ".join(f"{field}_ok IS NOT FALSE" for field in _COMPARED_FIELDS)
    return (
        skew_safe_join(bibs, records, "isbn")
        .withColumns(
            {
                f"{field}_ok": F.expr(f"ours.{field} = theirs.{field}")
                for field in _COMPARED_FIELDS
            }
        )
        .withColumn("confirmed", F.expr(f"title_ok IS TRUE AND {no_conflict}"))
    )
