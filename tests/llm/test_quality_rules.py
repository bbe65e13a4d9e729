import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col

from branchvoice.llm.quality_rules import QualityFilter, binomial_cdf
from branchvoice.llm.text_signals import COUNTS
from tests.helpers import assert_rows, explain_plan, rows_of
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    """Generate 100 random words, the first `n_symbols` of which end in a symbol."""
    return (random_text(seed, 100) + " ").replace(" ", "# ", n_symbols)


def make_strata(spark, group_specs):
    """Build document and label DataFrames from (language, count, symbols per 100 words, label) tuples."""
    doc_specs = [
        (lang, n_symbols, label)
        for lang, count, n_symbols, label in group_specs
        for _ in range(count)
    ]
    rows = [
        (i, make_text_with_symbols(i, n_symbols), lang)
        for i, (lang, n_symbols, _) in enumerate(doc_specs)
    ]
    return make_corpus(spark, rows), make_labels(
        spark, [(i, spec[2]) for i, spec in enumerate(doc_specs)]
    )


def test_counts_and_base_rules_match_brute_force(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \nx\n \nx\r\nx",
        "<a>|$",
    ]
    texts += [random_text(n, 45 + n, 2 + n % 7) for n in range(30)] + ["go " * 50_000]
    half_repeated_text = (
        f"{random_text(1, 15)} x {random_text(1, 15)} {random_text(2, 29)}"
    )
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, half_repeated_text, half_repeated_text.rpartition(" ")[0]], 100
        ),
    ]
    evaluated_df = QualityFilter().judge(
        with_clashing_columns(make_corpus(spark, rows)), make_labels(spark, [])
    )
    expected_counts = [(row[0], reference_counts(row[1])) for row in rows]
    failure_flags = [
        counts[0] < 50 or 2 * counts[4] > counts[0] for _, counts in expected_counts
    ]
    assert failure_flags[-2:] == [False, True]
    assert_rows(
        evaluated_df.select("doc_id", *COUNTS, "base_failed", "kept"),
        [
            (doc_id, *counts, failed, not failed)
            for (doc_id, counts), failed in zip(expected_counts, failure_flags)
        ],
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (1, 1), (3, 100), (40, 1000), (100, 100), (4200, 17_000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    for k, n, actual in rows_of(
        cases_df.withColumn("p", binomial_cdf(col("k"), col("n"), 0.25))
    ):
        term = total = 3**n
        for i in range(1, k + 1):
            term = term * (n - i + 1) // (3 * i)
            total += term
        assert math.isclose(actual, Fraction(total, 4**n), rel_tol=1e-8)


def test_calibrates_thresholds_per_stratum_from_labels(spark, as_if_huge):
    group_specs = [
        ("prose", 120, 0, 1),
        ("prose", 10, 30, 0),
        ("prose", 5, 30, None),
        ("prose", 5, 20, None),
        ("code", 120, 30, 1),
        ("code", 150, 30, 0),
        ("code", 10, 90, 0),
        (None, 20, 0, 1),
        (None, 10, 90, 0),
    ]
    evaluated_df = QualityFilter().judge(*make_strata(spark, group_specs))
    rejected_df = (
        evaluated_df.filter("NOT kept")
        .groupBy("stratum", "n_symbols", "failed_rules")
        .count()
    )
    assert_rows(
        rejected_df, [("prose", 30, ["symbols"], 15), ("code", 90, ["symbols"], 10)]
    )


@pytest.mark.parametrize(
    "good, other_strata, certified",
    [(58, 0, False), (59, 0, True), (71, 1, False), (72, 1, True)],
)
def test_required_sample_size_grows_with_number_of_strata(
    spark, good, other_strata, certified
):
    docs_df, labels_df = make_strata(
        spark, [("en", good, 0, 1), ("fr", other_strata, 0, 1)]
    )
    quality_filter = QualityFilter()
    trials_df = quality_filter.trials(
        quality_filter.measure(docs_df), labels_df
    ).filter("stratum = 'en' AND level = 1")
    assert_rows(trials_df.select("p_value", "certified"), [(0.95**good, certified)])


def test_calibration_ignores_duplicates_and_invalid_labels(spark):
    docs_df = make_corpus(
        spark, [(n, random_text(n > 90, 100), "en") for n in range(100)]
    )
    labels_df = make_labels(
        spark, [*((n, 1) for n in range(90)), (0, 0), (None, 1), (95, None), (96, 7)]
    )
    quality_filter = QualityFilter()
    assert_rows(
        quality_filter.trials(quality_filter.measure(docs_df), labels_df)
        .select("good")
        .distinct(),
        [(1,)],
    )


def test_filter_generalizes_to_held_out_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter("lang = 'en'")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    evaluated_df = (
        QualityFilter()
        .judge(docs_df, labels_df.filter("doc_id % 2 = 0"))
        .filter("NOT base_failed")
    )
    held_out_df = evaluated_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.2


def test_returns_passing_rows_unchanged(spark):
    docs_df = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    filtered_df = QualityFilter().apply(docs_df, make_labels(spark, []))
    assert "Python" not in explain_plan(
        QualityFilter().measure(docs_df)
    ) + explain_plan(filtered_df)
    assert_rows(
        filtered_df, docs_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 1 AND 5")
    )


def test_empty_table(spark):
    assert (
        QualityFilter()
        .judge(make_corpus(spark, []), make_labels(spark, [(1, 1)]))
        .isEmpty()
    )
