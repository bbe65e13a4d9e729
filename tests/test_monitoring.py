"""Tests for the monitoring and rating reports against hand-calculated results."""

from datetime import UTC, date, datetime

from branchvoice.operators import duplicates, monitoring, ratings
from branchvoice.schemas import PLACE_DETAILS, RAW_REVIEWS
from tests.helpers import assert_rows, make_df, reviews


def june(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 6, day, hour)


def may(day: int) -> datetime:
    return datetime(2025, 5, day)


def create_fetches_df(spark, *rows):
    """Build place details from (place ID, fetch time, name, optional review days in May) tuples."""

    def build_fetch_row(fetch_id, place_id, fetched_at, name, review_days=None):
        entries = review_days and [
            {"time": int(may(day).replace(tzinfo=UTC).timestamp())}
            for day in review_days
        ]
        return fetch_id, place_id, fetched_at, name, None, entries

    return make_df(
        spark,
        PLACE_DETAILS,
        [build_fetch_row(fetch_id, *row) for fetch_id, row in enumerate(rows)],
    )


def make_rated_reviews(
    branch: str, year_month: tuple[int, int], *star_ratings: float
) -> list[dict]:
    """Build one distinct review per rating for the given branch and month."""
    return [
        {
            "branch_name": branch,
            "rating": float(rating),
            "review_date": datetime(*year_month, 1, 0, n),
        }
        for n, rating in enumerate(star_ratings)
    ]


def test_places_to_fetch_are_stale_failed_or_never_fetched(spark):
    details_df = create_fetches_df(
        spark,
        ("elsewhere", june(10, 23), "E"),
        ("three days", june(7), "A"),
        ("four days", june(6, 23), "B"),
        *(("failed", june(9), "C"), ("failed", june(9, 1), None)),
        *(("recovered", june(8), None), ("recovered", june(9), None, [])),
        ("never answered", june(9), None),
    )
    place_ids = [
        "three days",
        "four days",
        "failed",
        "recovered",
        "never answered",
        "new",
    ]
    places_df = spark.createDataFrame(
        [(place_id, 1) for place_id in place_ids], ["place_id", "grid_no"]
    )
    assert_rows(
        monitoring.find_places_to_fetch(places_df, details_df).drop("grid_no"),
        [
            ("four days", "stale", june(6, 23)),
            ("failed", "failed", june(9)),
            ("never answered", "failed", None),
            ("new", "never_fetched", None),
        ],
    )


def test_review_gap_requires_full_page_starting_after_last_known_review(spark):
    details_df = create_fetches_df(
        spark,
        *(("gap", june(1), "A", [2, 1]), ("gap", june(2), "A", [9, 8, 7, 6, 5])),
        *(("touching", june(1), "B", [5]), ("touching", june(2), "B", [9, 8, 7, 6, 5])),
        *(("short", june(1), "C", [1]), ("short", june(2), "C", [9, 8, 7, 6])),
        ("stored", june(1), "D", [9, 8, 7, 6, 5]),
        ("unknown", june(1), "E", [9, 8, 7, 6, 5]),
    )
    existing_df = reviews(
        spark, *({"place_id": "stored", "review_date": may(day)} for day in (3, 9))
    )
    assert_rows(
        monitoring.find_review_gaps(details_df, existing_df),
        [
            ("gap", date(2025, 6, 2), may(2), may(5)),
            ("stored", date(2025, 6, 1), may(3), may(5)),
        ],
    )


def test_place_history_uses_latest_successful_fetch_per_day(spark):
    fetches = [
        (1, 0, "A"),
        (2, 0, "X"),
        (2, 9, "A"),
        (3, 0, None),
        (4, 0, "B"),
        (6, 0, "A"),
    ]
    details_df = create_fetches_df(
        spark, *(("p", june(day, hour), name) for day, hour, name in fetches)
    )
    first_seen_on = date(2025, 6, 1)
    renamed_on = date(2025, 6, 4)
    reverted_on = date(2025, 6, 6)
    assert_rows(
        monitoring.build_place_history(details_df).drop(
            "place_id", "formatted_address"
        ),
        [
            (1, "A", first_seen_on, renamed_on),
            (2, "B", renamed_on, reverted_on),
            (3, "A", reverted_on, None),
        ],
    )


def test_review_versions_are_ordered_by_first_load(spark):
    versions = [("a", 1.0), ("a", 2.0), ("b", 5.0), ("a", 1.0)]
    review_keys = [
        ("p", may(1)),
        ("p", datetime(1970, 1, 1)),
        (None, may(1)),
        ("p", None),
    ]
    rows = [
        {
            "place_id": place_id,
            "review_date": review_date,
            "review_text": text,
            "rating": rating,
        }
        for place_id, review_date in review_keys
        for text, rating in versions
    ]
    duplicate_rows = [{"place_id": "q", "review_date": may(1)}] * 2
    edited_df = duplicates.find_edited_reviews(reviews(spark, *rows, *duplicate_rows))
    assert_rows(edited_df, [("p", may(1), 3, 1, 3, 1.0, 5.0)])


def test_single_top_rating_does_not_outrank_many_good_ratings(spark):
    month = (2024, 1)
    low_volume_rows = make_rated_reviews("lone", month, 5, 0)
    rows = [
        *low_volume_rows,
        *low_volume_rows,
        *make_rated_reviews("many", month, *[4] * 10),
        *make_rated_reviews("poor", month, *[1] * 6),
    ]
    # After deduplication, the 17 valid ratings have a mean of 3.
    assert_rows(
        ratings.credible_ranking(reviews(spark, *rows)),
        [
            ("many", 10, 4.0, 3.5, 1),
            ("lone", 1, 5.0, 35 / 11, 2),
            ("poor", 6, 1.0, 2.25, 3),
        ],
    )


def test_rating_drop_requires_three_current_ratings_and_ten_in_prior_twelve_months(
    spark,
):
    cases = {
        "drops": ((2023, 1), 10, [4, 4, 4]),
        "dips": ((2023, 1), 10, [5, 5, 4]),
        "few now": ((2023, 1), 10, [1, 1]),
        "few before": ((2023, 1), 9, [1, 1, 1]),
        "long ago": ((2022, 12), 10, [1, 1, 1]),
    }
    rows = [
        row
        for branch, (baseline_month, baseline_count, current_ratings) in cases.items()
        for row in make_rated_reviews(branch, baseline_month, *[5] * baseline_count)
        + make_rated_reviews(branch, (2024, 1), *current_ratings)
    ]
    z_score = -1 / (0.25 * (1 / 3 + 1 / 10)) ** 0.5
    drops_df = ratings.rating_drops(reviews(spark, *rows))
    assert_rows(drops_df, [("drops", date(2024, 1, 1), 3, 4.0, 10, 5.0, z_score)])
