"""Backlog size and age metrics by language and location."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions import marc
from shelfready.functions.dates import (
    DATE_STAMP_FORMAT,
    age_in_days,
    format_date_stamp,
    whole_years,
)
from shelfready.functions.text import to_sql_list
from shelfready.operators.skew import top_per_group
from shelfready.operators.waiting import (
    get_items_in_process,
    get_unshelved_titles,
    get_distinct_waiting_items,
    get_waiting_titles,
)
from shelfready.rules import Rules
from shelfready.sources.tables import Tables

AGE_BANDS = {
    "n_under_90d": "age < 90",
    "n_under_1y": "age BETWEEN 90 AND 364",
    "n_under_5y": "age BETWEEN 365 AND 1824",
    "n_older": "age >= 1825",
    "n_undated": "age IS NULL",
}


def language_group(spark: SparkSession, language_col: str) -> Column:
    """Map ``language_col`` to its language group using the session's rules, or null if unmapped."""
    cases = (
        f"WHEN {language_col} IN ({to_sql_list(*codes)}) THEN {to_sql_list(group)}"
        for group, codes in Rules.of(spark).language_groups.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def with_language_group(df: DataFrame, language_col: str) -> DataFrame:
    """Add ``lang_group`` based on ``language_col`` and drop rows that have no group."""
    with_group = df.withColumn(
        "lang_group", language_group(df.sparkSession, language_col)
    )
    return with_group.where("lang_group IS NOT NULL")


def summarize_backlog(tables: Tables, run_date: date) -> DataFrame:
    """Return the waiting row count, 904$e date range and oldest item's age per language.

    ``maxdate`` corresponds to the maximum age, so it is the earliest creation date.
    """
    titles = get_waiting_titles(tables, f904e=marc.first_subfield("marc", "904", "e"))
    oldest_date = F.to_date(F.min("oldest_created"))
    return (
        with_language_group(titles, "language_code")
        .groupBy(F.col("language_code").alias("lang"))
        .agg(
            F.sum("n_rows").alias("total"),
            F.max("f904e").alias("max904"),
            F.min("f904e").alias("min904"),
            F.date_format(oldest_date, DATE_STAMP_FORMAT).alias("mincre"),
            F.lit(format_date_stamp(run_date)).alias("today"),
            age_in_days(oldest_date, run_date).alias("max_age_in_days"),
            oldest_date.alias("maxdate"),
        )
    )


def build_treemap_tiles(summary: DataFrame) -> DataFrame:
    """Return each language in the summary with its group, age in years and JSON treemap tile."""
    tile = F.expr("struct(total AS value, lang, lang_group AS `group`, age, maxdate)")
    with_group = with_language_group(summary, "lang")
    return with_group.select(
        "lang",
        "lang_group",
        "total",
        whole_years(F.col("max_age_in_days")).alias("age"),
        F.col("maxdate").cast("string"),
    ).withColumn("json_text", F.to_json(tile, {"ignoreNullFields": "false"}))


def rollup(summary: DataFrame) -> DataFrame:
    """Roll up the summary to each treemap tier: language, group and overall."""
    max_age = F.max("max_age_in_days")
    return (
        with_language_group(summary, "lang")
        .rollup("lang_group", "lang")
        .agg(
            F.expr("decode(grouping_id(), 0, 'language', 1, 'group', 'all') AS tier"),
            F.sum("total").alias("total"),
            max_age.alias("max_age_in_days"),
            whole_years(max_age).alias("age"),
            F.min("maxdate").alias("maxdate"),
        )
        .select(
            "tier", "lang_group", "lang", "total", "max_age_in_days", "age", "maxdate"
        )
    )


def count_by_age_band(tables: Tables, run_date: date) -> DataFrame:
    """Count waiting items by age band for each location."""
    band_counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in AGE_BANDS.items()
    ]
    return (
        get_distinct_waiting_items(tables)
        .withColumn("age", age_in_days("create_date", run_date))
        .groupBy("location_id", "location_name")
        .agg(
            F.count("*").alias("n_items"),
            *band_counts,
            F.avg("age").alias("mean_age_days"),
        )
    )


def get_oldest_items(
    tables: Tables, run_date: date, limit_per_location: int
) -> DataFrame:
    """Return the oldest waiting items per location, excluding those without a creation date."""
    dated_items = get_distinct_waiting_items(tables).where("create_date IS NOT NULL")
    return (
        top_per_group(
            dated_items,
            "location_id",
            ["create_date", "item_id"],
            limit_per_location,
            "pick_no",
        )
        .select("location_id", "pick_no", "item_id", "bib_id", "title", "create_date")
        .withColumn("age_days", age_in_days("create_date", run_date))
    )


def estimate_age_quantiles(tables: Tables, run_date: date) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of waiting time per language."""
    languages = (
        get_unshelved_titles(tables).select("mfhd_id", "language_code").distinct()
    )
    percentiles = F.percentile_approx(
        age_in_days("create_date", run_date), [0.5, 0.9, 0.99]
    )
    return (
        get_items_in_process(tables)
        .where("create_date IS NOT NULL")
        .join(languages, "mfhd_id")
        .groupBy("language_code")
        .agg(F.count("*").alias("n_items"), percentiles.alias("p"))
        .selectExpr(
            "language_code", "n_items", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def compute_quarterly_growth(tables: Tables, run_date: date) -> DataFrame:
    """Return the current backlog's added rows and running totals by language group and quarter."""
    items = (
        get_items_in_process(tables)
        .where(age_in_days("create_date", run_date) >= 0)
        .groupBy("mfhd_id", F.trunc("create_date", "quarter").alias("quarter_start"))
        .agg(F.sum("n_statuses").alias("n_statuses"))
    )
    titles = (
        with_language_group(get_unshelved_titles(tables), "language_code")
        .groupBy("mfhd_id", "lang_group")
        .agg(F.count("*").alias("n_links"))
    )
    # After this aggregation, there is at most one row per language group and quarter.
    additions = materialize(
        items.join(titles, "mfhd_id")
        .groupBy("lang_group", "quarter_start")
        .agg(F.expr("sum(n_statuses * n_links) AS n_added"))
    )
    first_quarter = additions.agg(F.min("quarter_start")).scalar()
    quarters = F.sequence(first_quarter, F.lit(run_date), F.expr("INTERVAL 3 MONTHS"))
    date_spine = (
        additions.select("lang_group")
        .distinct()
        .withColumn("quarter_start", F.explode(quarters))
    )
    cumulative_window = Window.partitionBy("lang_group").orderBy("quarter_start")
    quarter_total = F.sum("n_running").over(Window.partitionBy("quarter_start"))
    return (
        date_spine.join(additions, ["lang_group", "quarter_start"], "left")
        .fillna({"n_added": 0})
        .withColumn("n_running", F.sum("n_added").over(cumulative_window))
        .withColumn("share", F.col("n_running") / quarter_total)
    )
