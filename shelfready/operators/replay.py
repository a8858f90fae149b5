"""Replay the daily runs over a date range without iterating day by day.

(item, rule) pairs are independent, and a pair's state does not change between checks. Each pair
can therefore skip from one check to the first run day on which its cache entry has expired and its
lookup key has an answer. The time between checks is stored as intervals, and cumulative sums over
the interval boundaries give the daily counts. The number of Spark jobs does not depend on the
number of days.

Every array and window partition has at most one element per day, so the date range bounds its size.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions import copy_rules
from shelfready.functions.dates import next_run_day, run_days_through
from shelfready.operators import cache
from shelfready.operators.cache import CACHE_KEY
from shelfready.operators.picklists import is_kept
from shelfready.operators.responses import (
    IS_SETTLED,
    LOOKUP_KEY,
    evaluate_selected_responses,
    recency_order,
)
from shelfready.operators.skew import one_per_group, skew_safe_join

_REPLAY_METRIC_CONDITIONS = cache.METRIC_CONDITIONS | {"n_picklist": "is_kept"}
METRICS_SCHEMA = ", ".join(
    [
        "profile string, run_date date",
        *(f"{name} bigint" for name in _REPLAY_METRIC_CONDITIONS),
    ]
)


@dataclass(frozen=True)
class Replay:
    """A replay of every run day from ``first_day`` to ``last_day``, inclusive."""

    first_day: date
    last_day: date
    max_age: int

    def run(
        self,
        items: DataFrame,
        profiles: DataFrame,
        responses: DataFrame,
        cache_entries: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the metrics per profile and run day, and the cache entries the runs produce.

        ``items`` holds the distinct candidates with their rules, ``n_rows`` and ``create_date``. An
        item is included from its creation date, or from the start if that date is null. Each run
        sees the responses fetched by the end of its day. ``cache_entries`` is the state of the
        cache before the first day.
        """
        items, schedules, answers = self._prepared(items, responses, cache_entries)
        metrics = self._figures(items, profiles, self._spans(schedules, answers))
        last_checks = schedules.select(
            *CACHE_KEY, "identifier", F.inline(F.slice("checks", -1, 1))
        )
        return metrics, cache.to_cache_entries(
            _with_results(last_checks, answers), F.col("day")
        )

    def stays(
        self, items: DataFrame, responses: DataFrame, cache_entries: DataFrame
    ) -> DataFrame:
        """Return each interval of consecutive run days that an item is on a profile's picklist.

        An interval starts at ``listed_on`` and lasts ``n_run_days``. ``dropped_on`` is the first run
        day without the item, or null if it is still listed on the last run day. See :meth:`run` for
        the arguments.
        """
        items, schedules, answers = self._prepared(items, responses, cache_entries)
        item_key = ["profile", "item_id", "n_rows"]
        items = items.withColumn("if_unanswered", is_kept("''", "''").cast("int"))
        verdict_deltas = (
            items.join(self._spans(schedules, answers), CACHE_KEY)
            .withColumn("gain", is_kept().cast("int") - F.col("if_unanswered"))
            .selectExpr(
                *item_key, "stack(2, since, gain, until, -gain) AS (day, change)"
            )
        )
        # Deltas cancel out when consecutive verdicts give the item the same picklist status.
        transitions = (
            verdict_deltas.union(items.select(*item_key, "entered_on", "if_unanswered"))
            .withColumn("day", next_run_day(F.col("day")))
            .where((F.col("change") != 0) & (F.col("day") <= self.last_day))
            .groupBy(*item_key, F.col("day").alias("listed_on"))
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )
        next_transition = F.lead("listed_on").over(
            Window.partitionBy(*item_key).orderBy("listed_on")
        )
        last_listed = F.coalesce(F.date_sub("dropped_on", 1), F.lit(self.last_day))
        return (
            transitions.withColumn("dropped_on", next_transition)
            .where("change > 0")
            .withColumn(
                "n_run_days",
                run_days_through(last_listed) - run_days_through("listed_on") + 1,
            )
            .select(
                "profile", "item_id", "listed_on", "dropped_on", "n_run_days", "n_rows"
            )
        )

    def _prepared(
        self, items: DataFrame, responses: DataFrame, cache_entries: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Materialize the items in scope, their pairs' check schedules and the daily answers."""
        items = items.withColumn("entered_on", self._first_run_from("create_date"))
        items = materialize(items.where(F.col("entered_on") <= self.last_day))
        pairs = cache.get_lookup_pairs(items, "entered_on")
        answers = materialize(self._daily_answers(responses, pairs))
        schedules = materialize(
            self._schedules(pairs, self._timelines(answers), cache_entries)
        )
        return items, schedules, answers

    def _first_run_from(self, date_col: str) -> Column:
        return next_run_day(F.greatest(F.to_date(date_col), F.lit(self.first_day)))

    def _daily_answers(self, responses: DataFrame, pairs: DataFrame) -> DataFrame:
        """Evaluate each response that is the latest for a key in ``pairs`` on some run day."""
        since = self._first_run_from("fetched_at")

        def select_latest_per_day(df: DataFrame) -> DataFrame:
            in_range = df.withColumn("since", since).where(
                F.col("since") <= self.last_day
            )
            latest = one_per_group(
                in_range, [*LOOKUP_KEY, "since"], F.max_by, recency_order()
            )
            return latest.join(pairs.select(*LOOKUP_KEY).distinct(), LOOKUP_KEY)

        evaluated = evaluate_selected_responses(
            responses, select_latest_per_day, "outcome", *cache.ANSWER_COLUMNS
        )
        return evaluated.withColumn("since", since)

    def _timelines(self, answers: DataFrame) -> DataFrame:
        """Collect, per key, the sorted ``periods`` in which its latest response is settled."""
        until = F.lead("since").over(Window.partitionBy(*LOOKUP_KEY).orderBy("since"))
        return (
            answers.withColumn(
                "period", self._period(F.col("since"), until, F.col("response_id"))
            )
            .where(IS_SETTLED)
            .groupBy(*LOOKUP_KEY)
            .agg(F.sort_array(F.collect_list("period")).alias("periods"))
        )

    def _period(self, since: Column, until: Column, response_id: Column) -> Column:
        until = F.coalesce(until, F.lit(self.last_day + timedelta(days=1)))
        response_id = response_id.cast("bigint").alias("response_id")
        return F.struct(since.alias("since"), until.alias("until"), response_id)

    def _schedules(
        self, pairs: DataFrame, timelines: DataFrame, cache_entries: DataFrame
    ) -> DataFrame:
        """Compute each pair's ``checks`` and its existing entry's validity (``since``, ``until``)."""

        def find_first_check(due_date: Column) -> Column:
            def to_check(period: Column) -> Column:
                day = F.greatest(due_date, period.since).alias("day")
                return F.struct(day, period.response_id.alias("response_id"))

            remaining_periods = F.filter(
                "periods", lambda period: period.until > due_date
            )
            return F.transform(F.slice(remaining_periods, 1, 1), to_check)

        def append_next_check(checks: Column, _: Column) -> Column:
            expiry = F.date_add(
                F.try_element_at(checks, F.lit(-1)).day, max(self.max_age, 1)
            )
            return F.concat(checks, find_first_check(next_run_day(expiry)))

        # A pair without an identifier needs no response, so it can be checked on any day.
        full_range = F.array(
            self._period(F.lit(self.first_day), F.lit(None), F.lit(None))
        )
        periods = F.when(F.isnull("identifier"), full_range).otherwise(F.col("periods"))
        # A far-future entry starts out stale. It is used only if no check overwrites it first.
        validity_bounds = {
            "since": F.greatest(
                "entered_on", F.date_sub("checked_on", self.max_age - 1)
            ),
            "until": F.date_add("checked_on", self.max_age),
        }
        is_overwritten = F.get(find_first_check(F.col("entered_on")), 0).day < F.col(
            "since"
        )
        is_usable = (F.col("since") < F.col("until")) & ~is_overwritten.eqNullSafe(True)
        max_rechecks = (self.last_day - self.first_day).days // max(self.max_age, 1)
        steps = F.array_repeat(F.lit(0), max_rechecks)
        return (
            pairs.join(
                cache_entries.select(*CACHE_KEY, "checked_on", "guess", "elvi"),
                CACHE_KEY,
                "left",
            )
            .transform(skew_safe_join, timelines, LOOKUP_KEY, "left")
            .withColumns({"periods": periods, **validity_bounds})
            .withColumn("until", F.when(is_usable, F.col("until")))
            .withColumn("due", F.coalesce(next_run_day(F.col("until")), "entered_on"))
            .withColumn(
                "checks",
                F.aggregate(steps, find_first_check(F.col("due")), append_next_check),
            )
            .select(
                *CACHE_KEY, "identifier", "checks", "since", "until", "guess", "elvi"
            )
        )

    def _spans(self, schedules: DataFrame, answers: DataFrame) -> DataFrame:
        """Return the intervals in which a pair has a result. It is unanswered on all other days."""
        checks = _with_results(
            schedules.select(*CACHE_KEY, "identifier", F.inline("checks")), answers
        )
        verdict_cols = [
            *CACHE_KEY,
            "coalesce(guess, '') AS guess",
            "coalesce(elvi, '') AS elvi",
        ]
        check_spans = checks.selectExpr(
            *verdict_cols,
            f"stack(2, source, day, day + 1, 'cache', day + 1, day + {self.max_age})"
            " AS (source, since, until)",
        )
        initial_cache_spans = schedules.selectExpr(
            *verdict_cols, "'cache' AS source", "since", "until"
        )
        return check_spans.union(initial_cache_spans).where("since < until")

    def _figures(
        self, items: DataFrame, profiles: DataFrame, spans: DataFrame
    ) -> DataFrame:
        state_cols = ["source", "guess", "elvi"]
        unanswered_state = dict(zip(state_cols, map(F.lit, ("unanswered", "", ""))))
        answered_deltas = (
            items.join(spans, CACHE_KEY)
            .selectExpr(
                "*", "stack(2, since, n_rows, until, -n_rows) AS (run_date, change)"
            )
            .groupBy("profile", "keep_rule", "run_date", *state_cols)
            .agg(F.sum("change").alias("change"))
        )
        date_spine = F.explode(F.sequence(F.lit(self.first_day), F.lit(self.last_day)))
        unanswered_deltas = (
            items.selectExpr(
                "profile", "keep_rule", "entered_on AS run_date", "n_rows AS change"
            )
            .union(
                answered_deltas.selectExpr(
                    "profile", "keep_rule", "run_date", "-change"
                )
            )
            .union(profiles.select("profile", "keep_rule", date_spine, F.lit(0)))
        )
        metric_deltas = (
            F.expr(f"sum(if({condition}, change, 0)) AS {name}")
            for name, condition in _REPLAY_METRIC_CONDITIONS.items()
        )
        cumulative_window = Window.partitionBy("profile").orderBy("run_date")
        run_date = F.col("run_date")
        return (
            answered_deltas.unionByName(unanswered_deltas.withColumns(unanswered_state))
            .withColumn("is_kept", is_kept())
            .groupBy("profile", "run_date")
            .agg(*metric_deltas)
            .withColumns(
                {
                    name: F.sum(name).over(cumulative_window)
                    for name in _REPLAY_METRIC_CONDITIONS
                }
            )
            .where((run_date <= self.last_day) & (run_date == next_run_day(run_date)))
        )


def _with_results(checks: DataFrame, answers: DataFrame) -> DataFrame:
    """Add each check's ``source`` and the values it writes to the cache."""
    results = answers.select("response_id", *cache.ANSWER_COLUMNS)
    source = F.expr("if(identifier IS NULL, 'no_isbn', 'lookup')")
    return (
        skew_safe_join(checks, results, "response_id", "left")
        .withColumns({"source": source, "guess": copy_rules.guess_for_rule()})
        .fillna(cache.RESULT_DEFAULTS)
    )
