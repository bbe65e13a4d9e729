"""Quality filtering with statistically certified cutoffs, using only DataFrame operations.

Each rule has a sequence of cutoffs, fixed before any labels are seen. A strictness level selects
one cutoff per rule. In each stratum, documents labelled good form the holdout set for an exact
binomial test. The null hypothesis is that the level's false rejection rate exceeds `risk`.

Two corrections keep the family-wise error rate under `1 - confidence`. The error budget is split
equally across strata (Bonferroni). Within a stratum, fixed-sequence testing runs from lenient to
strict and stops at the first failure. Any certified level is then safe to use, and the one that
best separates the labels is selected. See Angelopoulos et al., "Learn then Test", 2021.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from branchvoice.llm import documents, text_signals
from branchvoice.llm.documents import materialize_and_free_shuffle
from branchvoice.operators.joins import lookup_join, prefilter_by_keys
from branchvoice.session import materialize

_TERMS_PER_ARRAY = 4096


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text when `signal`, a SQL expression over its counts, exceeds the level's cutoff."""

    name: str
    signal: str
    cutoffs: tuple[float, ...]

    def fails_at(self, level: Column) -> Column:
        """Return whether a text fails this rule at `level`.

        Level 0 rejects nothing, and levels beyond the last cutoff use the strictest one.
        """
        sorted_cutoffs = array(
            *(lit(float(cutoff)) for cutoff in sorted(self.cutoffs, reverse=True))
        )
        cutoff = get(sorted_cutoffs, least(level, lit(len(self.cutoffs))) - 1)
        return coalesce(expr(self.signal) > cutoff, lit(False))


RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (2, 1, 0.5, 0.25, 0.1, 0.05)
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", (30, 20, 15, 12, 10, 8)
    ),
    QualityRule(
        "short_words",
        "try_divide(n_words, word_chars)",
        (0.8, 0.65, 0.5, 0.4, 0.33, 0.28),
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_words)",
        (0.4, 0.2, 0.1, 0.05, 0.03, 0.01),
    ),
    QualityRule(
        "repeats",
        "try_divide(n_repeat_words, n_words)",
        (0.5, 0.47, 0.44, 0.4, 0.3, 0.2),
    ),
)

# Texts that are too short or mostly repetition are rejected regardless of the labels.
BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the binomial probability P(X <= successes) by summing all terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + (log(probability) - log1p(-probability))
        )
        log_total = greatest(log_term, acc["total"]) + F.log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk_end = least(chunk_start + _TERMS_PER_ARRAY - 1, successes)
        return aggregate(sequence(chunk_start, chunk_end), acc, add_term)

    log_p0 = trials * log1p(-probability)
    chunk_starts = sequence(lit(1), successes, lit(_TERMS_PER_ARRAY))
    log_sums = aggregate(
        chunk_starts, struct(log_p0.alias("term"), log_p0.alias("total")), add_chunk
    )
    return least(
        exp(when(successes > 0, log_sums["total"]).otherwise(log_p0)), lit(1.0)
    )


def _compute_quality_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    return text_signals.measure(docs, *passthrough_cols).withColumn(
        "base_failed", expr(BASE_REJECT_CONDITION)
    )


@dataclass(frozen=True)
class QualityFilter:
    """A filter that rejects at most `risk` of good texts per stratum, at the given `confidence`.

    The guarantee covers texts that pass the base rules and assumes the labelled texts are a random
    sample. If a stratum has too few labels to certify any level, only the base rules apply.

    Labels are rows of `doc_id` and `quality`, 1 for good and 0 for bad. Other values and null ids
    are ignored. Duplicate texts count once, and are considered good if any copy is labelled good.
    """

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1 and self.rules):
            raise ValueError(
                "Risk and confidence lie between 0 and 1, and a rule is needed."
            )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return each row's document key, stratum, counts and `base_failed` flag."""
        return _compute_quality_signals(
            docs, *documents.document_key_columns(), self._stratum()
        )

    def trials(self, signals: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rejection counts, `p_value` and `certified` flag per stratum and level."""
        valid_labels = labels.filter(col("quality").isin(0, 1))
        doc_labels = valid_labels.groupBy(documents.doc_id()).agg(
            F.max("quality").alias("quality")
        )
        holdout = (
            signals.filter("NOT base_failed")
            .join(doc_labels, "doc_id")
            .groupBy("stratum", "text_key", *text_signals.COUNTS)
            .agg((F.max("quality") == 1).alias("is_good"))
        )
        levels = sequence(lit(1), lit(max(len(rule.cutoffs) for rule in self.rules)))
        is_rejected = size(self._failed_rules()) > 0
        counts = materialize(
            holdout.withColumn("level", explode(levels))
            .groupBy("stratum", "level")
            .agg(
                count_if("is_good").alias("good"),
                count_if(is_rejected & col("is_good")).alias("good_rejected"),
                count_if(is_rejected & ~col("is_good")).alias("bad_rejected"),
            )
        )
        stratum_alpha = (1 - self.confidence) / max(
            counts.filter("level = 1").count(), 1
        )
        p_value = binomial_cdf(col("good_rejected"), col("good"), self.risk)
        running_max_p = F.max("p_value").over(
            Window.partitionBy("stratum").orderBy("level")
        )
        test_results = counts.withColumn("p_value", p_value)
        return test_results.withColumn("certified", running_max_p <= stratum_alpha)

    def choose_levels(self, test_results: DataFrame) -> DataFrame:
        """Select each stratum's certified `level` with the fewest errors, most lenient on ties."""
        gain = col("bad_rejected") - col("good_rejected")
        candidates = test_results.filter(col("certified") & (gain > 0))
        best_level = min_by("level", struct(-gain, "level"))
        return candidates.groupBy("stratum").agg(best_level.alias("level"))

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the `measure` columns, stratum level, failed_rules and kept for each input row.

        Null text has zero words and is rejected. A null stratum is its own group, and rows with
        null or duplicate ids are evaluated normally. Other columns are ignored. Empty input gives
        an empty result, and without labels only the base rules apply.
        """
        signals = materialize_and_free_shuffle(self.measure(docs))
        return self._verdicts(signals, self.trials(signals, labels))

    def apply(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows `judge` keeps, preserving duplicates and all columns regardless of name.

        One scan certifies the levels and a second applies them, which avoids shuffling the text.
        """
        stratum = col("stratum")
        rows = docs.select(
            documents.doc_id(),
            documents.text_or_empty(),
            self._stratum(),
            documents.row_struct(),
        )
        labelled = prefilter_by_keys(
            rows, labels.select(documents.doc_id()), ["doc_id"]
        )
        test_results = self.trials(
            _compute_quality_signals(
                labelled, *documents.document_key_columns(), stratum
            ),
            labels,
        )
        evaluated = self._verdicts(
            _compute_quality_signals(rows, stratum, col("row")), test_results
        )
        return evaluated.filter("kept").select("row.*")

    def _verdicts(self, signals: DataFrame, test_results: DataFrame) -> DataFrame:
        return (
            lookup_join(
                signals, materialize(self.choose_levels(test_results)), ["stratum"]
            )
            .withColumn("level", coalesce("level", lit(0)))
            .withColumn("failed_rules", self._failed_rules())
            .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        )

    def _stratum(self) -> Column:
        return col(self.stratum).cast("string").alias("stratum")

    def _failed_rules(self) -> Column:
        names = [when(rule.fails_at(col("level")), rule.name) for rule in self.rules]
        return array_compact(array(*names))
