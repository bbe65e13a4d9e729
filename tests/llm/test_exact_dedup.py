import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest

from branchvoice.llm.exact_dedup import (
    assign_duplicate_groups,
    drop_exact_duplicates,
    grace_merge,
    deduplicate_with_hash_table,
)
from tests.helpers import assert_rows
from tests.llm.helpers import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
    split_words,
)


def group_by_content(rows) -> dict[str, list[tuple]]:
    """Group rows by text, ignoring whitespace. The row to keep comes first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups["".join(split_words(row[1]))].append(row)
    return groups


def expected_groups(rows) -> list[tuple]:
    return [
        (row[0], group[0][0], len(group), rank == 0, digest(content))
        for content, group in group_by_content(rows).items()
        for rank, row in enumerate(group)
    ]


def digest(content: str) -> bytes:
    return hashlib.sha256(content.encode()).digest()


def make_record_batch(texts, hash_fn=digest) -> pa.RecordBatch:
    defaults = {"tie": 0, "group_size": 1}
    return pa.RecordBatch.from_pylist(
        [
            dict(
                row={"text": text},
                digest=hash_fn(text),
                length=len(text),
                doc_id=n,
                **defaults,
            )
            for n, text in enumerate(texts)
        ]
    )


def collect_group_sizes(batches) -> list[tuple]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    return sorted((row["doc_id"], row["group_size"]) for row in rows)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (5, "a  b"), (3, " ab\n"), (2, "AB"), (4, "a b")]
    result = assign_duplicate_groups(make_corpus(spark, rows)).drop("digest")
    singletons = [(2, 2, 1, True), (4, 4, 1, True)]
    assert_rows(
        result, [(1, 3, 3, False), (3, 3, 3, True), (5, 3, 3, False), *singletons]
    )


def test_hash_collisions_do_not_merge_different_content():
    colliding_batch = make_record_batch(
        ["a", "b", "a ", "c", "b"], lambda text: bytes(32)
    )
    assert collect_group_sizes(deduplicate_with_hash_table([colliding_batch])) == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_spills_recursively_and_cleans_up_spill_files(tmp_path):
    texts = [random_text(n % 400, 20) if n % 3 else "hot" for n in range(1800)]
    merged, max_depth = [], 0
    for batch in grace_merge(
        [make_record_batch(texts)], str(tmp_path), memory_bytes=2000
    ):
        merged.append(batch)
        max_depth = max(max_depth, len(list(tmp_path.iterdir())))
    assert collect_group_sizes(merged) == sorted(
        (texts.index(text), texts.count(text)) for text in set(texts)
    )
    assert max_depth >= 2 and not list(tmp_path.iterdir())


def test_merges_duplicates_larger_than_memory_budget(tmp_path):
    merged = grace_merge(
        [make_record_batch(["x" * 500] * 9 + ["y" * 500])],
        str(tmp_path),
        memory_bytes=10,
    )
    assert collect_group_sizes(merged) == [(0, 9), (9, 1)]


@pytest.mark.parametrize("memory_bytes", [3000, 2**20])
def test_handles_edge_cases_and_skewed_group(spark, as_if_huge, memory_bytes):
    rows = EDGE_CASE_ROWS + [
        (n, random_text(n % 40 * (n % 3), 10) + " " * (n % 5)) for n in range(100, 400)
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    assert_rows(assign_duplicate_groups(docs, memory_bytes), expected_groups(rows))


def test_removes_duplicates_and_preserves_all_columns(spark):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    extra_values = tuple(f"own {name}" for name in CLASHING_COLUMNS)
    result = drop_exact_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result,
        [
            group[0] + extra_values
            for group in group_by_content(EDGE_CASE_ROWS).values()
        ],
    )


def test_empty_table(spark):
    assert assign_duplicate_groups(make_corpus(spark, [])).isEmpty()
