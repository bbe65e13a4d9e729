import random

import pytest
from pyspark.sql.functions import spark_partition_id

from branchvoice.operators import joins
from branchvoice.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.helpers import LARGE_SCALE_CONF, assert_rows, explain_plan, rows_of, settings

LEFT_ROWS = list(
    enumerate(
        random.Random(1).choices(["hot", "hot", "a", "b", "", "lone", None], k=120)
    )
)
LOOKUP_ROWS = [("hot", 1), ("hot", 2), ("a", 3), ("", 4), (None, 5), ("unused", 6)]


def compute_expected_join(how: str) -> list[tuple]:
    result = []
    for row_id, key in LEFT_ROWS:
        matches = [
            (row_id, key, value)
            for lookup_key, value in LOOKUP_ROWS
            if lookup_key == key
        ]
        result += {
            "inner": matches,
            "left": matches or [(row_id, key, None)],
            "left_semi": [(row_id, key)] if matches else [],
            "left_anti": [] if matches else [(row_id, key)],
        }[how]
    return result


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF | {BROADCAST_BYTES: 0}], ids=["small", "huge"]
)
def test_lookup_join_matches_nested_loop_join(spark, how, limits):
    left_df = spark.createDataFrame(LEFT_ROWS, "number long, key string")
    lookup_df = spark.createDataFrame(LOOKUP_ROWS, "key string, value long")
    with settings(spark, limits):
        joined_df = joins.lookup_join(left_df, lookup_df, ["key"], how)
        assert ("_salt" in explain_plan(joined_df)) == bool(limits)
        assert_rows(joined_df, compute_expected_join(how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [2**20, 200, 0])
def test_sparse_join_matches_nested_loop_join(spark, how, limit):
    left_df = spark.createDataFrame(LEFT_ROWS, "number long, key string")
    lookup_df = spark.createDataFrame(LOOKUP_ROWS, "key string, value long")
    with settings(spark, LARGE_SCALE_CONF | {BROADCAST_BYTES: limit}):
        assert_rows(
            joins.sparse_join(left_df, lookup_df, ["key"], how),
            compute_expected_join(how),
        )


@pytest.mark.parametrize("limit", [2**20, 2_000, 0])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(spark, limit):
    key_hashes = joins.hash_join_keys(spark.range(0, 3_000, 3), ["id"])
    with settings(spark, {BROADCAST_BYTES: limit}):
        candidates, unmatched = map(
            rows_of, joins.split_by_bloom_filter(spark.range(3_000), key_hashes, ["id"])
        )
    assert sorted(candidates + unmatched) == [(n,) for n in range(3_000)]
    assert all(n % 3 for (n,) in unmatched)


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        LARGE_SCALE_CONF | {ROWS_PER_TASK: 200, "spark.sql.shuffle.partitions": 20},
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "inner")
        partition_sizes = [
            size for _, size in rows_of(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_fits_broadcast_measures_bytes_rather_than_rows(spark):
    with settings(spark, {BROADCAST_BYTES: 10_000}):
        assert joins.fits_broadcast(spark.range(100).selectExpr("string(id) AS text"))
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr("repeat('é', 6000) AS text")
        )


def test_top_rows_fit_broadcast_limit_and_exclude_long_keys(spark):
    terms_df = spark.range(1, 5_001).selectExpr(
        "IF(id = 1, repeat('x', 500), string(id)) AS term",
        "1000000 DIV id AS occurrences",
    )
    with settings(spark, {BROADCAST_BYTES: 12_000}):
        top_terms_df = joins.select_top_rows_for_broadcast(terms_df, ["term"], width=3)
        assert joins.fits_broadcast(top_terms_df)
    selected_ids = sorted(int(term) for (term,) in rows_of(top_terms_df, "term"))
    assert len(selected_ids) > 80 and selected_ids == list(
        range(2, len(selected_ids) + 2)
    )
