from collections import Counter
from fractions import Fraction

import pytest

from branchvoice.llm.mixing import cyclic_weights, listed_weights, mix_sources, plan_mix
from tests.helpers import assert_rows, explain_plan, rows_of
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
    split_words,
)

WEIGHTS = cyclic_weights([5, 2, 1])
SKEWED_ROWS = [
    (n, random_text(n, 1 + n % 17), "en", "hot" if n % 3 else f"s{n % 7}")
    for n in range(100, 400)
]


def reference_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(word_counts.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * word_counts[source]
            del weights[source]


def reference_budgets(rows) -> Counter:
    return Counter(
        {
            source: int(t + Fraction(1, 2))
            for source, t in reference_targets(rows).items()
        }
    )


@pytest.mark.parametrize("rows", [SKEWED_ROWS, EDGE_CASE_ROWS], ids=["skewed", "odd"])
def test_plan_allocates_exact_budget_per_source(spark, as_if_huge, rows):
    plan_rows = plan_mix(
        with_clashing_columns(make_corpus(spark, rows)), WEIGHTS
    ).collect()
    targets = reference_targets(rows)
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan_rows:
        assert row.target == pytest.approx(float(targets[row.source]))
        assert row.epochs * row.size <= row.taken <= min(row.epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    expected_sizes = Counter((row[0], len(split_words(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert (
        sampled_words == reference_budgets(rows) and max(truncated_docs.values()) <= 1
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline_df = plan_mix(make_corpus(spark, SKEWED_ROWS), WEIGHTS)
    assert_rows(
        plan_mix(make_corpus(spark, SKEWED_ROWS[::-1]).repartition(7), WEIGHTS),
        baseline_df,
    )
    reseeded_df = plan_mix(make_corpus(spark, SKEWED_ROWS), WEIGHTS, seed=1)
    assert rows_of(reseeded_df, "doc_id", "taken") != rows_of(
        baseline_df, "doc_id", "taken"
    )


DUPLICATE_ROWS = [(1, "a b c d e f g", "en", "x")] * 9 + [(2, "h i j", "en", "y")] * 17


@pytest.mark.parametrize(
    "rows",
    [SKEWED_ROWS, EDGE_CASE_ROWS, DUPLICATE_ROWS],
    ids=["skewed", "odd", "repeated"],
)
def test_mixed_word_counts_match_budgets(spark, rows):
    docs_df = with_clashing_columns(make_corpus(spark, rows))
    mixed_df = mix_sources(docs_df, WEIGHTS)
    assert mixed_df.dtypes == docs_df.dtypes
    assert not any(
        node in explain_plan(mixed_df) for node in ("Python", "Pandas", "InArrow")
    )
    sampled_words = Counter()
    for doc_id, text, source in rows_of(mixed_df, "doc_id", "text", "source"):
        assert any(row[0] == doc_id and (row[1] or "").startswith(text) for row in rows)
        sampled_words[source] += len(split_words(text))
    assert sampled_words == reference_budgets(rows)


def test_truncation_preserves_whitespace(spark):
    mixed_df = mix_sources(
        make_corpus(spark, [(1, " a\n\nb\tc  d ", "en", "x")]), WEIGHTS, share=1.5
    )
    assert_rows(mixed_df.select("text"), [(" a\n\nb\tc  d ",), (" a\n\nb",)])


def test_listed_weights_exclude_unlisted_sources_and_may_underfill_budget(spark):
    rows = [
        (1, "a b", "en", None),
        (2, random_text(2, 50), "en", "y"),
        (3, "c", "en", "z"),
    ]
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("z", -2.0)], "source string, weight double"
    )
    plan_df = plan_mix(make_corpus(spark, rows), listed_weights(weights_df))
    assert_rows(
        plan_df.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_empty_table_and_null_text(spark):
    assert plan_mix(make_corpus(spark, []), WEIGHTS).isEmpty()
    assert_rows(
        plan_mix(make_corpus(spark, [(1, None)]), WEIGHTS).select("target", "taken"),
        [(0.0, 0)],
    )
