from pathlib import Path

import pytest

from branchvoice.plans import maintenance
from branchvoice.schemas import FACT_REVIEWS, RAW_REVIEWS, Table
from branchvoice.sources import warehouse as warehouse_module
from branchvoice.sources.warehouse import Warehouse
from tests.helpers import assert_rows, make_df, reviews

NOTES = Table("notes", ("id bigint", "text string"), serial="id")
TAGS = Table("tags", NOTES.fields)
CURRENT = Table("current", NOTES.fields, key=("text",))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES, rows)


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.exists(NOTES)
    assert warehouse.read(NOTES).dtypes == [("id", "bigint"), ("text", "string")]
    assert warehouse.read(NOTES).count() == warehouse.greatest_id(NOTES) == 0


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a"), (2, "b")))
    snapshot_df = warehouse.read(NOTES)
    warehouse.replace(NOTES, snapshot_df.filter("id = 2"))
    assert_rows(warehouse.read(NOTES), [(2, "b")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


def test_transaction_commits_changes_atomically(spark, warehouse, notes):
    reader = Warehouse(spark, warehouse.root)
    with warehouse.transaction():
        warehouse.append(NOTES, notes((1, "a")))
        warehouse.append(TAGS, warehouse.read(NOTES))
        assert not reader.exists(NOTES)
    for df in reader.read_together(NOTES, TAGS).values():
        assert_rows(df, [(1, "a")])


def test_task_failure_during_write_rolls_back_transaction(spark, warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")))
    failing_df = spark.range(9).selectExpr(
        "id", "IF(id = 8, raise_error('disk full'), 'x') AS text"
    )
    with pytest.raises(Exception, match="disk full"), warehouse.transaction():
        warehouse.mark("done")
        warehouse.write({NOTES: notes((2, "b")), TAGS: failing_df}, replace=True)
    assert_rows(warehouse.read(NOTES), [(1, "a")])
    assert not warehouse.exists(TAGS) and not warehouse.marked("done")


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction():
        warehouse.mark("winner", 2)
        Warehouse(spark, warehouse.root).mark("winner", 1)
    assert (
        warehouse.marked("winner")
        == Warehouse(spark, warehouse.root).marked("winner")
        == 1
    )


def test_id_high_water_mark_persists_until_replace_or_truncate(warehouse, notes):
    warehouse.append(NOTES, notes((-3, "a")))
    assert warehouse.greatest_id(NOTES) == -3
    warehouse.seal(NOTES)
    warehouse.append(NOTES, notes((9, "b"), (None, "c")))
    assert warehouse.greatest_id(NOTES) == 9
    warehouse.replace_unsealed(NOTES, notes((4, "d")))
    assert warehouse.greatest_id(NOTES) == 9
    assert_rows(warehouse.read(NOTES), [(-3, "a"), (4, "d")])
    warehouse.replace(NOTES, notes((2, "e")))
    assert warehouse.greatest_id(NOTES) == 2 and warehouse.read_sealed(NOTES) is None
    warehouse.truncate(NOTES)
    assert warehouse.greatest_id(NOTES) == 0


def test_upsert_keeps_latest_row_per_key_across_compaction(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_MOST_UPSERT_FOLDERS", 2)
    for batch in (
        [(1, "a"), (1, None), (1, "")],
        [(2, "a")],
        [(3, None)],
        [(0, "a"), (4, "b")],
    ):
        warehouse.upsert(CURRENT, notes(*batch))
    assert len(warehouse.folders(CURRENT)) == 2
    assert_rows(warehouse.read(CURRENT), [(0, "a"), (3, None), (1, ""), (4, "b")])


def test_external_files_are_not_modified_or_listed_for_cleanup(
    warehouse, notes, tmp_path
):
    notes((1, "a")).write.parquet(external_dir := str(tmp_path / "given"))
    files_before = sorted(Path(external_dir).iterdir())
    warehouse.adopt(NOTES, external_dir)
    warehouse.append(NOTES, notes((2, "b")))
    _, appended_dir = warehouse.folders(NOTES)
    assert warehouse.unused_folders() == []
    warehouse.replace(NOTES, notes((3, "c")))
    assert warehouse.unused_folders() == [appended_dir]
    assert sorted(Path(external_dir).iterdir()) == files_before


def test_other_sessions_read_published_tables_by_name(spark, warehouse):
    for review_id in (1, 2):
        warehouse.append(RAW_REVIEWS, reviews(spark, {"id": review_id}))
    warehouse.truncate(FACT_REVIEWS)
    assert maintenance.publish_views(warehouse, "review") == [
        "raw_reviews",
        "fact_reviews",
    ]
    other_session = spark.newSession()
    assert_rows(other_session.table("review.raw_reviews"), warehouse.read(RAW_REVIEWS))
    assert other_session.sql("SELECT review_id FROM review.fact_reviews").count() == 0
