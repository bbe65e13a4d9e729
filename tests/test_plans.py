"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date, datetime

import pytest

from branchvoice.operators import cleaning, duplicates, sentiment, star
from branchvoice.operators.dashboards import ReviewFilter
from branchvoice.queries import all_queries
from branchvoice.queries.inputs import Inputs
from branchvoice.queries.reporting import RANKING_PAGE
from branchvoice.schemas import ENRICHED_REVIEWS, YEAR_COLUMN
from tests.helpers import explain_plan, reviews, rows_of

QUERIES = all_queries()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Round|Single)", plan))


@pytest.fixture
def inputs(spark, small_dir) -> Inputs:
    return Inputs(spark, small_dir)


def test_cleaning_and_sentiment_avoid_shuffles_joins_and_python_udfs(inputs):
    cleaned_df = cleaning.clean(inputs.reviews(), inputs.stop_words())
    plan = explain_plan(
        sentiment.fill_sentiment(cleaned_df, inputs.stop_words(), inputs.lexicon())
    )
    assert not re.search("Exchange|Join|Python", plan)


def test_sentiment_with_large_word_lists_avoids_shuffles_and_joins(spark, inputs):
    words_df = spark.range(10_000).selectExpr("'w' || id AS word")
    stop_words_df = words_df.selectExpr("*", "'en' language")
    lexicon_df = words_df.selectExpr("*", "1D polarity")
    plan = explain_plan(
        sentiment.fill_sentiment(inputs.reviews(), stop_words_df, lexicon_df)
    )
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Join", plan)


def test_export_uses_single_shuffle(inputs):
    assert (
        count_shuffles(
            explain_plan(star.build_export_rows(inputs.reviews(), inputs.members()))
        )
        == 1
    )


def test_uncovered_banks_uses_single_scan(spark, small_dir):
    plan = explain_plan(QUERIES["uncovered_banks"](spark, small_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_substring_filters_are_pushed_down(inputs):
    plan = explain_plan(RANKING_PAGE.apply(inputs.reviews()), "formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "StringContains(bank_name" in pushed_filters
        and "StringContains(location" in pushed_filters
    )


def test_date_range_filter_prunes_year_partitions(spark, warehouse):
    rows = [
        {"review_date": datetime(year, 12, 31)} for year in (1970, 2022, 2023, 2024)
    ]
    warehouse.replace(ENRICHED_REVIEWS, reviews(spark, *rows, {}))
    reviews_df = warehouse.read(ENRICHED_REVIEWS.widened(f"{YEAR_COLUMN} int"))
    filtered_df = ReviewFilter(date(2023, 1, 1), date(2023, 12, 31)).apply(reviews_df)
    (partition_filters,) = re.findall(
        "PartitionFilters: .*", explain_plan(filtered_df, "formatted")
    )
    assert (
        ">= 2023" in partition_filters
        and "<= 2023" in partition_filters
        and rows_of(filtered_df, "id") == [(3,)]
    )
    assert rows_of(ReviewFilter(last_day=date(1980, 1, 1)).apply(reviews_df), "id") == [
        (1,)
    ]


def test_deduplication_uses_partial_aggregation_and_single_shuffle(inputs):
    plan = explain_plan(duplicates.deduplicate_reviews(inputs.reviews()))
    assert count_shuffles(plan) == 1 and "partial_min_by" in plan


def test_build_facts_resolves_dimension_ids_without_shuffle(inputs):
    assert (
        count_shuffles(
            explain_plan(star.build_facts(inputs.reviews(), inputs.members()))
        )
        == 0
    )


def test_dashboard_query_pushes_down_filters_and_prunes_text_column(spark, small_dir):
    plan = explain_plan(
        QUERIES["filtered_sentiment_trend"](spark, small_dir), "formatted"
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for predicate in ("In(bank_name", "In(sentiment", "LessThan(review_date"):
        assert predicate in pushed_filters
    assert "review_text" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "places_near_grid",
        "uncovered_banks",
        "branch_ranking",
        "review_vocabulary",
        "missed_review_gaps",
        "branch_rating_drops",
    ],
)
def test_queries_avoid_cross_joins_and_single_partition_shuffles(
    spark, small_dir, name
):
    plan = explain_plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


def test_top_terms_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = explain_plan(QUERIES["top_terms_by_bank_sentiment"](spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
