"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The join traverses node pairs and prunes a pair once the Hamming distance between its prefixes
exceeds `budget`. Few pairs can be pruned near the root. However, by the pigeonhole principle, two
matching fingerprints agree on at least one of `budget + 1` bit blocks. Each block therefore gets
its own trie, with fingerprints rotated to start at that block, which must match exactly.

Spark expands the upper levels until each node pair fits in a single task. Tasks traverse the
remaining levels and return a spanning forest of the matches rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from branchvoice.llm.batches import Batches, group_start_mask
from branchvoice.operators.joins import lookup_join
from branchvoice.session import ROWS_PER_TASK, materialize, get_size_limit

# A node pair is keyed by its trie's rotation, its depth, the smaller prefix and the prefix XOR.
_NODE_PAIR_KEY = ["turn", "depth", "low_node", "flips"]
_LEVELS_PER_STEP = 4
_PAIR_BATCH_SIZE = 2**17


def find_spanning_edges(fingerprints_df: DataFrame, budget: int) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges form the same connected components as all pairs within Hamming distance `budget`.
    """
    if not 0 <= budget < 64:
        raise ValueError("The bit distance must be from 0 to 63.")
    return (
        reduce(DataFrame.unionByName, _iter_task_sized_pairs(fingerprints_df, budget))
        .repartition(*_NODE_PAIR_KEY)
        .sortWithinPartitions(*_NODE_PAIR_KEY, "bits")
        .mapInArrow(partial(_link_partition, budget=budget), "a long, b long")
    )


def _iter_task_sized_pairs(
    fingerprints_df: DataFrame, budget: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the fingerprints under each node pair that fits in a single task."""
    max_rows = max(2, get_size_limit(fingerprints_df.sparkSession, ROWS_PER_TASK))
    depth = 64 // (budget + 1)
    rotations = explode(sequence(lit(0), lit(budget * depth), lit(depth)))
    rotated = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    level_df = fingerprints_df.select("fingerprint", rotations.alias("turn"))
    level_df = level_df.withColumns({"bits": rotated, "flips": lit(0).cast("long")})
    while True:
        node = col("bits").bitwiseAND(lit(-1 << (64 - depth)))
        low_node = least(node, node.bitwiseXOR(col("flips")))
        level_df = level_df.withColumns(
            {"depth": lit(depth), "node": node, "low_node": low_node}
        )
        has_both_nodes = (col("flips") == 0) | (F.min("node") != F.max("node"))
        sizes_df = level_df.groupBy(*_NODE_PAIR_KEY).agg(
            count("*").alias("size"), has_both_nodes.alias("descend")
        )
        oversized_df = materialize(sizes_df.filter(col("size") > max_rows).drop("size"))
        if oversized_df.isEmpty():
            yield level_df
            return
        flagged_df = materialize(lookup_join(level_df, oversized_df, _NODE_PAIR_KEY))
        yield flagged_df.filter(col("descend").isNull()).drop("descend")

        step = min(_LEVELS_PER_STEP, 64 - depth)
        depth += step
        child_masks = [col("flips") + (mask << (64 - depth)) for mask in range(2**step)]
        level_df = flagged_df.filter("descend").drop("descend")
        level_df = level_df.withColumn("flips", explode(array(*child_masks)))
        level_df = level_df.filter(bit_count("flips") <= budget)


class _Tries:
    """Path-compressed tries over sorted runs of `bits`. Leaves have the lowest node indices."""

    def __init__(self, bits: np.ndarray, is_trie_start: np.ndarray):
        self.leaves = len(bits)
        self.sample = np.tile(bits, 2)
        self.open_bits = np.zeros(2 * self.leaves, np.uint64)
        self.zero, self.one = np.zeros((2, 2 * self.leaves), np.int64)
        first_leaf, last_leaf = np.tile(np.arange(self.leaves), (2, 2))
        node_by_start, node_by_end = np.tile(np.arange(self.leaves), (2, 1))
        # Each boundary between adjacent leaves becomes a node at their highest differing bit.
        boundaries = np.flatnonzero(~is_trie_start)
        for height in range(1, 65):
            at_height = (bits[boundaries] ^ bits[boundaries - 1]) >> np.uint64(
                height - 1
            ) <= 1
            splits = boundaries[at_height]
            boundaries = boundaries[~at_height]
            nodes = self.leaves + splits
            self.open_bits[nodes] = 2**height - 1
            self.zero[nodes], self.one[nodes] = (
                node_by_end[splits - 1],
                node_by_start[splits],
            )
            first_leaf[nodes], last_leaf[nodes] = (
                first_leaf[self.zero[nodes]],
                last_leaf[self.one[nodes]],
            )
            node_by_start[first_leaf[nodes]] = node_by_end[last_leaf[nodes]] = nodes
        self.roots = node_by_start[is_trie_start]

    def near_leaves(self, pairs: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield leaf pairs within Hamming distance `budget` under a 2 x N array of node pairs."""
        stack = [pairs]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            suffix_mask = self.open_bits[a] | self.open_bits[b]
            within_budget = (
                np.bitwise_count((self.sample[a] ^ self.sample[b]) & ~suffix_mask)
                <= budget
            )
            yield pairs[:, within_budget & (suffix_mask == 0) & (a != b)]
            pairs = pairs[:, within_budget & (suffix_mask != 0)]
            if pairs.size:
                stack.append(self._children(*pairs))

    def _children(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Expand the higher node of each pair into its children. A self-pair yields three pairs."""
        is_self_pair = a == b
        zero = self.zero[a[is_self_pair]]
        one = self.one[a[is_self_pair]]
        a, b = a[~is_self_pair], b[~is_self_pair]
        higher, other = np.where(self.open_bits[a] >= self.open_bits[b], [a, b], [b, a])
        child_pairs = [[self.zero[higher], other], [self.one[higher], other]]
        return np.hstack([[zero, zero], [zero, one], [one, one], *child_pairs])


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add edges to the union-find forest `roots` and map each item to its component's minimum."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _link_pairs(table: pa.Table, budget: int) -> pa.RecordBatch:
    is_pair_start = group_start_mask(
        *(table[name].to_numpy() for name in _NODE_PAIR_KEY)
    )
    is_node_start = is_pair_start | group_start_mask(table["node"].to_numpy())
    tries = _Tries(table["bits"].to_numpy().view(np.uint64), is_node_start)
    self_pair_roots = tries.roots[table["flips"].to_numpy()[is_node_start] == 0]
    right_idx = np.flatnonzero(~is_pair_start[is_node_start])
    pairs = np.hstack(
        [
            [self_pair_roots, self_pair_roots],
            [tries.roots[right_idx - 1], tries.roots[right_idx]],
        ]
    )

    fingerprints, fingerprint_idx = np.unique(
        table["fingerprint"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for leaf_pairs in tries.near_leaves(pairs, budget):
        roots = _union_components(roots, fingerprint_idx[leaf_pairs])
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _link_partition(batches: Batches, budget: int) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges, buffering each batch's last node pair as it may continue in the next."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_pair_start = np.flatnonzero(
            group_start_mask(*(table[name].to_numpy() for name in _NODE_PAIR_KEY))
        )[-1]
        pending = table.slice(last_pair_start).to_batches()
        if last_pair_start:
            yield _link_pairs(table.slice(0, last_pair_start), budget)
    if pending:
        yield _link_pairs(pa.Table.from_batches(pending), budget)
