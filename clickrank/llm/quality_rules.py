"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate.

The rules tighten together over a grid of strictness levels that is fixed before any label is seen.
Every level is tested on each stratum's labelled documents, following Learn then Test (Angelopoulos
et al., 2021): a level is certified if an exact binomial test rules out a false rejection rate above
the allowed maximum. A Bonferroni correction is applied across strata. Levels need no further
correction: they are nested, so fixed-sequence testing applies.

Only built-in Spark functions are used. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.expressions import binomial_p_value
from clickrank.llm.text_counts import text_counts
from clickrank.llm.texts import DOC_ID, TEXT, doc_id, sanitize_text
from clickrank.operators.lookup import look_up
from clickrank.runtime.scratch import store

STRATUM = "stratum"

# Base rules, applied to every stratum without calibration.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

LEVELS = 20


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when the ratio of two counts violates a cutoff.

    The cutoff moves geometrically from ``lenient`` at level 1 to ``strict`` at the last level.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level, or null for level 0."""
        ratio = self.strict / self.lenient
        cutoffs = [
            self.lenient * ratio ** (step / (LEVELS - 1)) for step in range(LEVELS)
        ]
        return F.get(F.lit(cutoffs), level - 1)

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the row's ratio violates the cutoff. Ties and nulls pass."""
        ratio = F.try_divide(self.count, self.per)
        is_violation = ratio > cutoff if self.strict < self.lenient else ratio < cutoff
        return F.coalesce(is_violation, F.lit(False))


RULES = (
    Rule("most_symbols_per_word", "n_symbols", "n_words", 4.0, 0.02),
    Rule("most_duplicate_lines", "n_dup_lines", "n_lines", 0.95, 0.4),
    Rule("most_capitals", "n_capitals", "word_chars", 0.95, 0.1),
    Rule("most_word_length", "word_chars", "n_words", 40.0, 10.0),
    Rule("least_word_length", "word_chars", "n_words", 1.1, 3.0),
)


def compute_text_counts(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Materialise each row's ``doc_id``, ``stratum``, ``text_counts`` and ``base_failed``.

    A null text has no words and so fails the base rules. A null stratum becomes an empty string.
    """
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias(STRATUM)
    texts = docs.select(doc_id(), stratum, sanitize_text())
    counts = texts.select(DOC_ID, STRATUM, F.inline(F.array(text_counts(F.col(TEXT)))))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return store(counts.withColumn("base_failed", base_failed), "text-counts")


def _outcomes_by_level(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count good and bad documents, and the misclassifications of each, per stratum and level."""

    def passes_rules(level: Column) -> Column:
        return ~F.array_max(
            F.array(*(rule.rejects(rule.cutoff(level)) for rule in rules))
        )

    levels = F.sequence(F.lit(0), F.lit(LEVELS))
    first_failure = F.size(F.filter(levels, passes_rules)).alias("first_failure")
    histogram = holdout.select(STRATUM, "is_good", first_failure)
    histogram = histogram.groupBy(*histogram.columns).count()
    is_good = F.col("is_good")
    is_rejected = F.col("level") >= F.col("first_failure")
    conditions = {
        "good": is_good,
        "false_rejections": is_good & is_rejected,
        "bad": ~is_good,
        "missed": ~is_good & ~is_rejected,
    }
    sums = (
        F.sum(F.col("count") * cond.cast("int")).alias(name)
        for name, cond in conditions.items()
    )
    return (
        histogram.withColumn("level", F.explode(levels))
        .groupBy(STRATUM, "level")
        .agg(*sums)
    )


def calibrate_rules(
    counts: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the selected ``level``, rule cutoffs and test statistics for each labelled stratum.

    With probability ``confidence``, no stratum's rules reject more than ``max_false_rejection`` of
    its good documents (label 1) that pass the base rules, assuming the labelled documents are a
    random sample. The certified level with the fewest errors is selected, taking the median on ties.
    A stratum with too few labels to certify any level stays at level 0, which rejects nothing.

    Labels other than 0 and 1 are ignored. Ids are deduplicated and count as good if any label is 1.
    """
    labels_by_id = labels.filter(F.col(label_col).isin(0, 1)).groupBy(doc_id())
    doc_labels = labels_by_id.agg((F.max(label_col) == 1).alias("is_good"))
    holdout = (
        counts.filter(~F.col("base_failed"))
        .dropDuplicates([DOC_ID])
        .join(doc_labels, DOC_ID)
    )
    outcomes = store(_outcomes_by_level(holdout, rules), "rule-outcomes")
    n_tested_strata = outcomes.filter(
        (F.col("level") == 0) & (F.col("good") > 0)
    ).count()

    p_value = binomial_p_value(
        F.col("false_rejections"), F.col("good"), max_false_rejection
    )
    is_certified = F.col("p_value") * n_tested_strata <= 1 - confidence
    eligible = outcomes.withColumn("p_value", p_value).filter(
        is_certified | (F.col("level") == 0)
    )
    errors = F.col("false_rejections") + F.col("missed")
    stratum_window = Window.partitionBy(STRATUM)
    with_min_errors = eligible.withColumn("fewest", F.min(errors).over(stratum_window))
    best_levels = with_min_errors.filter(errors == F.col("fewest"))
    tied_levels = F.sort_array(
        F.collect_list(F.struct(*eligible.drop(STRATUM).columns))
    )
    median_level = F.get(
        tied_levels, F.floor((F.size(tied_levels) - 1) / 2).cast("int")
    )
    selected = (
        best_levels.groupBy(STRATUM)
        .agg(median_level.alias("chosen"))
        .select(STRATUM, "chosen.*")
    )
    cutoffs = {rule.name: rule.cutoff(F.col("level")) for rule in rules}
    return store(selected.withColumns(cutoffs), "rule-cutoffs")


def apply_rules(
    counts: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``failed_rules`` names, and a ``kept`` flag for rows passing all rules and base rules.

    Strata without cutoffs use only the base rules. Every row is evaluated, including duplicates.
    """
    rule_cutoffs = cutoffs.select(STRATUM, *(rule.name for rule in rules))
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.rejects(F.col(rule.name)), rule.name) for rule in rules))
    )
    passes_all = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    with_cutoffs = look_up(counts, rule_cutoffs, [STRATUM])
    return with_cutoffs.select(
        *counts.columns, passes_all.alias("kept"), failed_rules.alias("failed_rules")
    )
