"""Picklist count history: building new rows and analyzing trends, gaps and outliers.

Windows partitioned by profile see at most one row per day, so the date range bounds their size.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfready.functions.dates import (
    DISPLAY_DATE_FORMAT,
    parse_stamp,
    run_days_through,
    format_date_stamp,
)
from shelfready.operators.skew import skew_safe_join
from shelfready.sources.tables import SCHEMAS, create_small_table

HISTORY_COLUMNS = ["profile", "run_date", "n_items"]


def filter_by_run_date(history: DataFrame, run_date: date) -> DataFrame:
    """Return the rows whose ``run_stamp`` matches the run date."""
    return history.where(F.col("run_stamp") == format_date_stamp(run_date))


def get_unrecorded_counts(
    history: DataFrame, counts: Mapping[str, int], run_date: date
) -> dict[str, int]:
    """Return the profile counts that are not yet recorded in the history for the run date."""
    counts_df = create_small_table(
        history.sparkSession, "profile string, n_items bigint", counts.items()
    )
    matched = (
        filter_by_run_date(history, run_date)
        .join(counts_df, counts_df.columns)
        .select("profile")
        .distinct()
    )
    recorded_profiles = {row.profile for row in matched.collect()}
    return {
        profile: count
        for profile, count in counts.items()
        if profile not in recorded_profiles
    }


def build_history_rows(
    spark: SparkSession, counts: Mapping[str, int], run_date: date, last_seq: Column
) -> DataFrame:
    """Build history rows for the run date, with sequence numbers starting after ``last_seq``."""
    rows = [
        (seq, profile, format_date_stamp(run_date), count)
        for seq, (profile, count) in enumerate(sorted(counts.items()), start=1)
    ]
    numbered_rows = create_small_table(spark, SCHEMAS["count_history"], rows)
    return numbered_rows.withColumn("run_seq", F.col("run_seq") + last_seq)


def parse_valid_rows(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse ``run_date``, keep ``extra_cols`` and drop rows without a profile, valid date or count."""
    run_date = parse_stamp("run_stamp").alias("run_date")
    return history.select(
        "run_seq", "profile", run_date, "n_items", *extra_cols
    ).dropna(subset=HISTORY_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed history rows, keeping the lowest ``run_seq`` of each."""
    return lines.groupBy(*HISTORY_COLUMNS).agg(F.min("run_seq").alias("run_seq"))


def get_daily_counts(history: DataFrame) -> DataFrame:
    """Return the count from the latest run for each profile and date."""
    by_day = parse_valid_rows(history).groupBy("profile", "run_date")
    return by_day.agg(F.max_by("n_items", "run_seq").alias("n_items"))


def compute_extents(history: DataFrame) -> DataFrame:
    """Return each profile's date range, count range and most recently appended row."""
    return _aggregate_extents(parse_valid_rows(history))


def _aggregate_extents(lines: DataFrame) -> DataFrame:
    return lines.groupBy("profile").agg(
        F.count("*").alias("n_points"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.min("n_items").alias("min_items"),
        F.max("n_items").alias("max_items"),
        F.max_by("run_date", "run_seq").alias("latest_date"),
        F.max_by("n_items", "run_seq").alias("latest_items"),
        F.max("run_seq").alias("latest_seq"),
    )


def build_sparklines(history: DataFrame) -> DataFrame:
    """Return the valid rows with date and count min-max scaled to [0, 1] per profile."""
    return with_scaled_coordinates(parse_valid_rows(history))


def with_scaled_coordinates(lines: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``is_latest`` to parsed history rows."""
    x = "try_divide(datediff(run_date, first_date), datediff(last_date, first_date))"
    y = "try_divide(n_items - min_items, max_items - min_items)"
    return skew_safe_join(lines, _aggregate_extents(lines), "profile").selectExpr(
        *lines.columns,
        f"zeroifnull({x}) AS x",
        f"zeroifnull({y}) AS y",
        "run_seq = latest_seq AS is_latest",
    )


def summarize_by_quarter(history: DataFrame) -> DataFrame:
    """Compute each picklist's quarterly mean and closing size, change and share of the total."""
    quarters = (
        get_daily_counts(history)
        .groupBy("profile", F.trunc("run_date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("n_items").alias("mean_items"),
            F.max_by("n_items", "run_date").alias("closing_items"),
        )
    )
    totals = quarters.groupBy("quarter_start").agg(
        F.sum("closing_items").alias("all_items")
    )
    prev_closing = F.lag("closing_items").over(
        Window.partitionBy("profile").orderBy("quarter_start")
    )
    return skew_safe_join(quarters, totals, "quarter_start").select(
        *quarters.columns,
        (F.col("closing_items") - prev_closing).alias("change_items"),
        F.try_divide("closing_items", "all_items").alias("share"),
    )


def find_missed_runs(history: DataFrame, run_date: date) -> DataFrame:
    """Find gaps up to the run date where a profile has no rows for scheduled run days."""
    next_run = F.lead("last_run").over(
        Window.partitionBy("profile").orderBy("last_run")
    )
    gap_end = F.coalesce(F.date_sub("next_run", 1), F.lit(run_date))
    n_missed = run_days_through(gap_end) - run_days_through("last_run")
    return (
        get_daily_counts(history)
        .where(F.col("run_date") <= F.lit(run_date))
        .selectExpr("profile", "run_date AS last_run")
        .withColumn("next_run", next_run)
        .withColumn("n_missed", n_missed.cast("int"))
        .where("n_missed > 0")
    )


def get_latest_state(history: DataFrame, run_date: date) -> DataFrame:
    """Return each picklist's latest size as of the run date, its change and the runs missed since."""
    profile_window = Window.partitionBy("profile").orderBy("run_date")
    runs_behind = run_days_through(F.lit(run_date)) - run_days_through("run_date")
    return (
        get_daily_counts(history)
        .where(F.col("run_date") <= F.lit(run_date))
        .withColumn(
            "change_items", F.col("n_items") - F.lag("n_items").over(profile_window)
        )
        .withColumn("is_last", F.lead("run_date").over(profile_window).isNull())
        .where("is_last")
        .select(
            "profile",
            F.date_format("run_date", DISPLAY_DATE_FORMAT).alias("freshness_date"),
            "n_items",
            "change_items",
            runs_behind.cast("int").alias("runs_behind"),
        )
    )


def detect_outliers(
    history: DataFrame, min_items: int = 5, min_share: float = 0.25
) -> DataFrame:
    """Find daily counts that deviate sharply from the rolling median of the previous five."""
    trailing_window = (
        Window.partitionBy("profile").orderBy("run_date").rowsBetween(-5, -1)
    )
    abs_delta = F.abs("delta")
    return (
        get_daily_counts(history)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("n_items").over(trailing_window))
        )
        .where("size(earlier) = 5")
        .selectExpr(
            *HISTORY_COLUMNS,
            "get(earlier, 2) AS baseline",
            "n_items - get(earlier, 2) AS delta",
        )
        .where((abs_delta >= min_items) & (abs_delta > F.col("baseline") * min_share))
    )


def forecast_counts(history: DataFrame, target_date: date) -> DataFrame:
    """Forecast each profile's count on the target date by linear regression, floored at 0."""
    # With days counted from the target date, the intercept is the forecast.
    day_offset = F.datediff("run_date", F.lit(target_date))
    is_constant = F.min("n_items") == F.max("n_items")
    return (
        get_daily_counts(history)
        .groupBy("profile")
        .agg(
            F.count("*").alias("n_points"),
            F.when(is_constant, 0.0)
            .otherwise(F.regr_slope("n_items", day_offset))
            .alias("slope_per_day"),
            F.greatest(F.regr_intercept("n_items", day_offset), F.lit(0.0)).alias(
                "forecast_items"
            ),
        )
        .where("n_points > 1")
    )
