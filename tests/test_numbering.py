import random
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from branchvoice.operators.numbering import (
    with_row_number,
    with_rank,
    with_running_total,
)
from tests.helpers import assert_rows, rows_of

pytestmark = pytest.mark.usefixtures("as_if_huge")

_random = random.Random(3)
# About half of the rows share the same score.
ROWS = [
    (
        key,
        _random.choice(["a", "a", "b", None]),
        _random.choice([5, _random.randrange(9)]),
    )
    for key in _random.sample(range(-500, 500), 300)
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, "key long, team string, score long")


def test_row_numbers_are_consecutive_across_partitions(table):
    expected = [(*row, 41 + index) for index, row in enumerate(sorted(ROWS))]
    assert_rows(with_row_number(table, ["key"], "position", after=40), expected)


def test_row_numbers_restart_in_each_group(table):
    expected = [
        (*row, sum(team == row[1] and key <= row[0] for key, team, _ in ROWS))
        for row in ROWS
    ]
    assert_rows(with_row_number(table, ["key"], "position", by="team"), expected)


def test_ties_share_rank_across_partitions(table):
    expected = [(*row, 1 + sum(score > row[2] for _, _, score in ROWS)) for row in ROWS]
    assert_rows(with_rank(table, col("score"), "rank", unique="key"), expected)


def test_running_totals_accumulate_across_partitions(table):
    totals = accumulate(score for _, _, score in sorted(ROWS))
    expected = [(*row, total) for row, total in zip(sorted(ROWS), totals)]
    assert_rows(with_running_total(table, ["key"], "score", "total"), expected)


@pytest.mark.parametrize("order", [[], ["key"]])
def test_row_numbers_are_consecutive_and_stable_after_task_retries(table, order):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    numbered_df = with_row_number(
        table.mapInArrow(fail_first_attempt, table.schema), order, "position"
    )
    rows = rows_of(numbered_df, "key", "position")
    assert sorted(position for _, position in rows) == list(range(1, len(ROWS) + 1))
    assert {key for key, _ in rows} == {row[0] for row in ROWS}
    assert rows_of(numbered_df, "key", "position") == rows
