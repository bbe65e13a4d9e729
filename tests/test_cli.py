"""Tests that run CLI commands in-process against a warehouse the commands build."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from branchvoice import cli
from branchvoice.plans.reports import CHARTS
from branchvoice.schemas import (
    CATALOG,
    ENRICHED_REVIEWS,
    EXPORT_CSV,
    FACT_REVIEWS,
    RAW_REVIEWS,
    SCHEMA_TESTS,
)
from branchvoice.session import get_shared_dir
from tests.helpers import read_csv_records, reviews, rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def finished(spark, warehouse):
    rows = [
        {
            "bank_name": bank,
            "branch_name": f"{bank} Branch",
            "rating": rating,
            "review_date": date,
        }
        for bank, rating, date in (
            ("A", 1.0, datetime(2024, 1, 31, 23, 59)),
            ("A", 5.0, datetime(2024, 2, 1)),
            ("B", 2.0, datetime(2024, 1, 1)),
            ("C", 3.0, datetime(2024, 1, 1)),
        )
    ]
    return warehouse.replace(ENRICHED_REVIEWS, reviews(spark, *rows))


def test_external_snapshot_is_restored_migrated_and_published(spark, run, tmp_path):
    snapshot_path = tmp_path / "snapshot.csv"
    row = "7,p,B,B Branch,Rue,,,,NA,4.0,2024-01-02 03:04:05"
    snapshot_path.write_text(f"{','.join(RAW_REVIEWS.columns)}\n{row}\n")
    assert run("restore", "--snapshot", snapshot_path) == 0
    assert run("add-language-column") == run("publish", "restored") == 0
    published_df = spark.table("restored.raw_reviews")
    assert rows_of(published_df, "id", "language", "review_text") == [(7, None, "NA")]


def test_strict_mode_blocks_export_when_schema_tests_fail(
    run, warehouse, finished, tmp_path
):
    daily_args = [
        "daily",
        "--input",
        tmp_path,
        "--run-id",
        "monday",
        "--steps",
        "star",
        "test",
    ]
    assert run(*daily_args, "export", "--strict") == cli.FAILED_TESTS
    assert (
        warehouse.exists(SCHEMA_TESTS)
        and read_csv_records(warehouse.root, EXPORT_CSV) == []
    )
    assert run(*daily_args, "catalog", "export") == 0
    assert len(read_csv_records(warehouse.root, EXPORT_CSV)) == 4
    assert warehouse.read(CATALOG).count() == 4 * 2 + len(FACT_REVIEWS.columns)


def test_report_applies_filters(run, finished, tmp_path):
    filter_args = ["--banks", "A", "B", "--last-day", "2024-01-31"]
    assert (
        run("report", "top-branches", *filter_args, "--output", tmp_path / "top") == 0
    )
    top_branches = rows_of(pq.read_table(tmp_path / "top"))
    assert top_branches == [(1, "B Branch", 1, 2.0), (2, "A Branch", 1, 1.0)]


def test_report_succeeds_for_every_chart(run, finished):
    assert [run("report", chart) for chart in CHARTS] == [0] * len(CHARTS)


def test_report_fails_when_warehouse_is_missing(run):
    assert run("report", "ratings") == cli.MISSING_INPUT


def test_query_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert (
        "top_rated_branches\n      The ten best-rated branches."
        in capsys.readouterr().out
    )
