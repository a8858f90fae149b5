"""Jobs that run the daily and weekly reports with per-call rule overrides."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import run_concurrently
from shelfready.functions.copy_rules import DOCUMENTED_SUBJECT_TAGS
from shelfready.operators.picklists import is_kept
from shelfready.plans.backlog import treemap_export
from shelfready.plans.daily import run_day
from shelfready.plans.run import PicklistRun
from shelfready.rules import LANGUAGE_GROUPS, Rules
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.workspace import Workspace

_EXTRA_LANGUAGE_GROUPS = {"Greek": ("gre", "grc"), "CJK": ("chi", "jpn", "kor")}


def run_with_rules(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    in_process_status: Sequence[int] | None = None,
    subject_tags: Sequence[str] | None = None,
    strict_identifiers: bool | None = None,
    clean_call_numbers: bool | None = None,
    language_groups: Mapping[str, Sequence[str]] | None = None,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Run the daily pipeline and the treemap export with library-specific settings.

    The five settings are the fields of :class:`Rules`. Omitted ones are inherited from the session,
    which is not modified. Returns each distinct candidate with its row count, verdict, picklist
    flag, language group and language backlog size.
    """
    settings = {
        "in_process_status": in_process_status,
        "subject_tags": subject_tags,
        "strict_identifiers": strict_identifiers,
        "clean_call_numbers": clean_call_numbers,
        "language_groups": language_groups,
    }
    overrides = {name: value for name, value in settings.items() if value is not None}
    session = replace(Rules.of(spark), **overrides).session(spark)
    workspace = Workspace(spark, work_dir)
    run = PicklistRun.open(session, data_dir, workspace.root.path, run_date, max_age)
    run.require_inputs()
    (_, verdicts_df), tiles_df = run_concurrently(
        session,
        partial(run_day, run),
        partial(
            treemap_export, session, data_dir, workspace.root.path, run_date=run_date
        ),
    )

    key_columns = ["profile", "item_id", "bib_id"]
    detail_columns = ["isbn", "source", "guess", "callno", "on_picklist"]
    languages_df = tiles_df.selectExpr(
        "lang AS language_code", "lang_group", "total AS lang_total"
    )
    report_df = (
        verdicts_df.withColumn("on_picklist", is_kept())
        .groupBy(*key_columns, *detail_columns, "language_code")
        .agg(F.count("*").alias("n_rows"))
        .join(languages_df, "language_code", "left")
        .select(*key_columns, "n_rows", *detail_columns, "lang_group", "lang_total")
    )
    return workspace.publish("verdicts", report_df)


def site_rules_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Run the reports for an example library that overrides all five settings.

    It adds a second in-process status, uses the documented subject tags, skips lookups of non-ISBN
    text, cleans call numbers, and also tracks its Greek and East Asian backlog.
    """
    return run_with_rules(
        spark,
        data_dir,
        work_dir,
        in_process_status=(22, 23),
        subject_tags=DOCUMENTED_SUBJECT_TAGS,
        strict_identifiers=True,
        clean_call_numbers=True,
        language_groups=LANGUAGE_GROUPS | _EXTRA_LANGUAGE_GROUPS,
        run_date=run_date,
        max_age=max_age,
    )
