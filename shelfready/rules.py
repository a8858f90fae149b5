"""Library-specific rules, stored under a single Spark session config key.

They apply to every job in a session, so reports stay consistent with the picklists:

    spark-submit --conf 'spark.shelfready.rules={"in_process_status": 23}' ...
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfready.functions.copy_rules import SUBJECT_TAGS

RULES_SETTING = "spark.shelfready.rules"

# The languages of the weekly snapshot, by group. These differ from the picklist profiles.
LANGUAGE_GROUPS = {
    "Arabic": ("ara",),
    "Turkish": ("tur",),
    "Latin American": ("spa", "por", "cat"),
    "Cyrillic": ("rus", "ukr", "bul", "srp", "chu", "chv", "tat", "aze", "bel"),
    "Roman": ("eng", "fre", "ger", "ita", "dut", "rum", "lat"),
}


@dataclass(frozen=True)
class Rules:
    """Library-specific rule configuration.

    Attributes:
        in_process_status: One or more item status codes that mean "in process".
        subject_tags: The tags that count as a subject in the member-copy rules.
        strict_identifiers: Treat text such as ``cloth:`` as a missing ISBN and skip its lookup.
        clean_call_numbers: Strip stray subfield delimiters from the call numbers in verdicts.
        language_groups: The language codes in the backlog reports, by group.
    """

    in_process_status: int | Sequence[int] = 22
    subject_tags: Sequence[str] = SUBJECT_TAGS
    strict_identifiers: bool = False
    clean_call_numbers: bool = False
    language_groups: Mapping[str, Sequence[str]] = field(
        default_factory=LANGUAGE_GROUPS.copy
    )

    def __post_init__(self):
        groups = self.language_groups
        if not all([self.statuses, self.subject_tags, groups, *groups.values()]):
            raise ValueError(
                "statuses, subject tags and language groups must not be empty"
            )

    @property
    def statuses(self) -> list[int]:
        """All item statuses that mean "in process"."""
        status = self.in_process_status
        return [status] if isinstance(status, int) else list(status)

    @classmethod
    def parse(cls, text: str) -> "Rules":
        """Parse rules from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text))

    @classmethod
    def of(cls, spark: SparkSession) -> "Rules":
        """Load the rules from the session config."""
        return cls.parse(spark.conf.get(RULES_SETTING, "{}"))

    def apply(self, spark: SparkSession) -> None:
        """Store these rules in the session config for all subsequent jobs."""
        spark.conf.set(RULES_SETTING, json.dumps(asdict(self)))

    def session(self, spark: SparkSession) -> SparkSession:
        """Create an isolated session on the same cluster with ``spark``'s config and these rules."""
        new_session = spark.newSession()
        for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
            # Application-level configs cannot be set at runtime, and both sessions share them.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
        self.apply(new_session)
        return new_session
