"""Quality rules, with results stored in a ledger of per-document metrics and failure bits.

The texts are scanned once to write the ledger. A policy is a bitmask over the failure bits, so
evaluating another policy or running ablations reads only a few numbers per document and no text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.llm.arrays import numbered
from shelfready.llm.texts import TokenizedTexts, map_texts, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letter_words",
    "n_capital_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Failure condition for each rule. A rule's position determines its bit in every stored ledger, so
# append new rules, including new thresholds for existing rules, at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown quality rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return sum(_rule_bitmask(rule) for rule in set(self.rules))

    def violations(self) -> Column:
        """Return the bitmask of failed policy rules. A row that predates a rule fails the job."""
        stale_error = F.raise_error(
            f"the ledger lacks a rule of policy {self.version}; write it anew"
        )
        all_evaluated = F.col("evaluated").bitwiseAND(self.mask) == self.mask
        return F.when(all_evaluated, F.col("failures").bitwiseAND(self.mask)).otherwise(
            stale_error
        )


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letter_words",
        "shouting",
    ),
)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Evaluate every rule on every row, write the ledger to a new ``path`` and return it.

    Each row has ``doc_id``, the bitmasks ``evaluated`` and ``failures``, and these counts:

    - ``n_words``: words; ``word_chars``: their code points; ``n_symbols``: those in ``#*$%&|<>``;
    - ``n_letter_words``: words containing a letter; ``n_capital_words``: all-uppercase words;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text;
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank duplicates of an earlier line.

    For a null or empty text, all counts are 0 and only ``too_short`` fails. An empty table produces
    an empty ledger.
    """
    metrics = map_texts(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    failures = " | ".join(
        f"if({condition}, {_rule_bitmask(rule)}L, 0L)"
        for rule, condition in RULES.items()
    )
    evaluated = sum(map(_rule_bitmask, RULES))
    ledger = metrics.selectExpr(
        "*", f"{evaluated}L AS evaluated", f"{failures} AS failures"
    )
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {"kept": policy.violations() == 0, "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from a policy.

    ``n_failed`` counts documents that fail the rule. ``n_regained`` counts those that fail no other
    policy rule, and ``words_regained`` their words. ``n_kept_without`` counts documents that would
    pass without the rule. All counts are 0 for an empty ledger.
    """
    violation_counts = ledger.groupBy(policy.violations().alias("bits")).agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )

    def sum_where(column: str, condition: str) -> Column:
        return F.expr(f"zeroifnull(sum({column}) FILTER (WHERE {condition}))")

    def build_rule_stats(rule: str) -> Column:
        bit = _rule_bitmask(rule)
        return F.struct(
            F.lit(rule).alias("rule"),
            sum_where("n_docs", f"bits & {bit} != 0").alias("n_failed"),
            sum_where("n_docs", f"bits = {bit}").alias("n_regained"),
            sum_where("n_words", f"bits = {bit}").alias("words_regained"),
            sum_where("n_docs", f"bits & ~{bit} = 0").alias("n_kept_without"),
        )

    return violation_counts.agg(
        F.array(*map(build_rule_stats, policy.rules)).alias("rules")
    ).select(F.inline("rules"))


def _rule_bitmask(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _compute_metrics(texts: pa.StringArray) -> list[np.ndarray]:
    words = split_words(texts)
    return [
        words.counts(),
        words.totals(pc.utf8_length(words.vocabulary)),
        words.totals(pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")),
        words.totals(pc.match_substring_regex(words.vocabulary, r"\pL")),
        words.totals(pc.utf8_is_upper(words.vocabulary)),
        _count_repeated_words(words),
        *_count_lines_and_duplicates(texts),
    ]


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Trigram ids are collision-free: they encode the text and first two words, then the third word.
    """
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    vocab_size = len(words.vocabulary)
    first, second, third = (words.codes[starts + shift] for shift in range(3))
    bigram_ids = numbered(
        (words.rows[starts] * vocab_size + first) * vocab_size + second
    )
    trigram_ids = numbered(bigram_ids * vocab_size + third)
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_repeated], minlength=words.n_texts)


def _count_lines_and_duplicates(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = np.asarray(
        pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    )
    rows = np.repeat(np.arange(len(texts)), lines.value_lengths())[is_nonblank]
    distinct_keys = np.unique(
        numbered(lines.flatten())[is_nonblank] * len(texts) + rows
    )
    n_lines = np.bincount(rows, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        distinct_keys % len(texts), minlength=len(texts)
    )
