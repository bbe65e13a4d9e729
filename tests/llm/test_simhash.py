import random
import string
from itertools import combinations

import pytest
import xxhash

from branchvoice.llm.components import find_component_roots
from branchvoice.llm.hamming_trie import find_spanning_edges
from branchvoice.llm.simhash import drop_near_copies, assign_near_duplicate_groups
from branchvoice.session import ROWS_PER_TASK
from tests.helpers import assert_rows, rows_of, settings
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_corpus,
    random_text,
    with_clashing_columns,
    split_words,
)


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(lowercase_table))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    binary_hashes = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    majority_bits = "".join(
        "01"[2 * column.count("1") > len(binary_hashes)]
        for column in zip(*binary_hashes)
    )
    return to_int64(int(majority_bits or "0", 2))


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def near_pairs(fingerprints, budget: int):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= budget
    ]


def clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprint clusters from random walks, plus one dense hypercube.

    Each step flips 1-6 bits to cover distances on both sides of the Hamming threshold.
    """
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(
        {
            to_int64(fp)
            for fp in [*fingerprints, *(fingerprints[5] ^ n << 30 for n in range(64))]
        }
    )


def assert_links_span_all_near_pairs(spark, fingerprints, budget):
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = rows_of(find_spanning_edges(fingerprints_df, budget))
    expected = reference_components(fingerprints, near_pairs(fingerprints, budget))
    assert reference_components(fingerprints, edges) == expected
    return edges


@pytest.mark.parametrize("budget", [0, 1, 3, 4, 6])
def test_trie_join_matches_brute_force(spark, budget):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_links_span_all_near_pairs(spark, clustered_fingerprints(budget), budget)


def test_oversized_trie_nodes_use_distributed_traversal(spark):
    with settings(spark, {ROWS_PER_TASK: 12}):
        assert_links_span_all_near_pairs(spark, clustered_fingerprints(7), 3)


def test_dense_cluster_edge_count_is_linear_in_node_count(spark):
    fingerprints = list(range(1024))
    assert len(assert_links_span_all_near_pairs(spark, fingerprints, 3)) < 5 * len(
        fingerprints
    )


def test_connected_components_of_path_star_and_random_graphs(spark, as_if_huge):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (500, 500)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    roots = reference_components(range(501), edges)
    result_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, random_text(n % 3, 600).upper() + f" end{n}") for n in range(30)
    ]
    rows += [(20, "a b"), (21, "A\nB"), (22, "a b c d"), (23, random_text(0, 600))]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_components(fingerprints, near_pairs(set(fingerprints), 3))

    def get_component_id(fp):
        doc_ids = [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if roots[other_fp] == roots[fp]
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    groups_df = assign_near_duplicate_groups(
        with_clashing_columns(make_corpus(spark, rows))
    )
    expected = [
        (row[0], fp, get_component_id(fp)) for row, fp in zip(rows, fingerprints)
    ]
    assert len(set(roots.values())) < len(set(fingerprints))
    assert_rows(groups_df.select("doc_id", "fingerprint", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 4, 5, 6, 7, 7, None, -(2**63), 8)],
    )


def test_empty_table(spark):
    assert assign_near_duplicate_groups(make_corpus(spark, [])).isEmpty()
