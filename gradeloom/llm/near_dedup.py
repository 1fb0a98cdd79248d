"""Detect near-duplicate documents using a chosen-path set similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join"
(2018). Each tree node selects a few MinHash functions and assigns every document to one child per
selected token, so similar documents tend to share nodes while dissimilar ones are separated.

1. Texts are read once to compute signatures. Only narrow rows are passed through the trees.
2. Small nodes are compared pairwise on sketches. A large node stops splitting early only when it
   consists almost entirely of one duplicate group, which no further token would split.
3. Documents with similar sketches, directly or transitively, form a candidate group. Their texts are
   fetched once and compared on their full shingle sets; only this exact comparison creates a link.

Tasks emit spanning star graphs rather than all pairs, so shuffle size is linear in the size of a
duplicate group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import slices_by_bytes
from gradeloom.llm.components import find_component_roots, label_connected_components
from gradeloom.llm.frames import SideTable, join_lookup, stage, unique_column_name
from gradeloom.llm.shingles import (
    four_bit_sketches,
    intersection_sizes,
    minhash_signatures,
    shingle_sets,
)
from gradeloom.runtime import frees_scratch

SIGNATURE_LENGTH = 128
SKETCH_WORDS = SIGNATURE_LENGTH // 16
# Number of tree levels between node size counts, each of which requires a shuffle.
LEVELS_PER_PASS = 3
MIN_PASSES = 3
# Gives the sketch comparison a false negative rate of a few in 100,000 for pairs at the threshold.
SKETCH_DEVIATIONS = 4.5
SIGNATURE_BATCH_BYTES = 1 << 20
NODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration for the chosen-path similarity join.

    Documents are linked when the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. Trees are added until a pair exactly at the threshold shares a node with
    probability ``recall``. Nodes with at most ``leaf_size`` documents are compared pairwise. A task
    verifies at most two blocks of about ``block_documents`` documents or ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    leaf_size: int = 128
    block_documents: int = 500
    block_shingles: int = 400_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if (
            min(
                self.shingle_words,
                self.leaf_size,
                self.block_documents,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError("sizes must be at least 1")

    def passes(self, num_docs: int) -> int:
        """Return the number of passes needed to separate the documents even if all share half their shingles."""
        depth = math.log2(max(num_docs / self.leaf_size, 2))
        return max(math.ceil(depth / LEVELS_PER_PASS), MIN_PASSES)

    def trees(self, depth: int) -> int:
        """Return the minimum number of trees for the target recall, even if a pair must survive ``depth`` levels."""
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
        )
        likelihood = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** match_counts[::-1]
        )
        extra_prob, min_branches = math.modf(1 / self.threshold)
        survival_prob = np.ones(len(match_counts))
        for _ in range(depth):
            miss_prob = 1 - survival_prob * match_counts / SIGNATURE_LENGTH
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        for num_trees in range(1, 1000):
            if likelihood @ (1 - survival_prob) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
        )

    @property
    def sketch_distance(self) -> float:
        """Maximum Hamming distance between the sketches of a candidate pair."""
        expected_mismatches = SIGNATURE_LENGTH * (1 - self.threshold)
        return 2 * expected_mismatches + SKETCH_DEVIATIONS * math.sqrt(
            expected_mismatches * (4 * self.threshold + 1)
        )


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    join: ChosenPathJoin = ChosenPathJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Each connected component is identified by its minimum id, and that document is the one kept.
    Texts are never truncated for comparison. Null texts and texts without words are never linked.
    Neither are rows with a null id; they are kept, with a null component. Rows with the same id count
    as one document that has all their texts, and each row is returned. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    texts = texts.withColumn("doc", F.xxhash64("id", "text"))
    schema = (
        "id long, doc long, n_shingles long, signature array<int>, sketch array<long>"
    )
    all_signatures = stage(texts.mapInArrow(partial(_compute_signatures, join), schema))

    signatures = all_signatures.filter("id IS NOT NULL AND n_shingles > 0")
    num_rows, num_docs = signatures.agg(F.count("*"), F.count_distinct("doc")).first()
    if num_docs < num_rows:
        signatures = signatures.dropDuplicates(["doc"])
        texts = texts.distinct()
    candidates = _candidate_groups(
        signatures, _find_similar_documents(signatures, num_docs, join)
    )
    roots = find_component_roots(
        _verify_candidates(candidates, texts, join), "id", "linked"
    )

    labelled = join_lookup(all_signatures, F.col("id"), roots, "found", F.col("doc"))
    component_id = F.coalesce("found.root", "id")
    return labelled.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    join: ChosenPathJoin = ChosenPathJoin(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose id is kept by ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(docs, join, id_column, text_column).toDF(
        "id", "size", "component", "kept"
    )
    duplicate_id_col = unique_column_name(docs, "copy")
    duplicate_ids = SideTable.of(
        groups.filter("NOT kept").select(F.col("id").alias(duplicate_id_col))
    )
    deduplicated = docs.join(
        duplicate_ids.joinable, F.col(id_column) == F.col(duplicate_id_col), "left_anti"
    )
    # Counting ids is far cheaper than shuffling all texts, and usually shows that the shuffle is unnecessary.
    has_repeated_ids = not groups.groupBy("id").count().filter("count > 1").isEmpty()
    return (
        deduplicated.dropDuplicates([id_column, text_column])
        if has_repeated_ids
        else deduplicated
    )


def _find_similar_documents(
    signatures: DataFrame, num_docs: int, join: ChosenPathJoin
) -> DataFrame:
    """Build the trees and return edges from ``doc`` to ``linked``, with summed cluster sizes as ``company``."""
    num_passes = join.passes(num_docs)
    tree_id = F.explode(
        F.sequence(F.lit(1), F.lit(join.trees(num_passes * LEVELS_PER_PASS)))
    )
    members = signatures.select("doc", "signature", tree_id.alias("node"))
    members = members.withColumn("node", F.xxhash64(F.lit(join.seed), "node"))
    edges = []
    for passes_left in reversed(range(num_passes)):
        nodes = _get_shared_node_members(
            _assign_child_nodes(members, join.threshold), signatures
        )
        small_nodes = nodes.filter(F.col("size") <= join.leaf_size).groupBy("node")
        leaves = small_nodes.agg(
            F.collect_list(F.struct("doc", "sketch")).alias("members")
        ).select("members")
        edges.append(
            leaves.mapInArrow(
                partial(_compare_sketches, join), "doc long, linked long, company long"
            )
        )
        large_nodes = _with_dissimilar_counts(
            nodes.filter(F.col("size") > join.leaf_size), join
        )
        is_terminal = (F.col("strangers") <= join.leaf_size) | F.lit(passes_left == 0)
        edges.append(
            large_nodes.filter(is_terminal).select(
                "doc", "linked", F.col("size").alias("company")
            )
        )
        pending = SideTable.of(large_nodes.filter(~is_terminal).select("doc", "node"))
        if pending.is_empty:
            break
        members = signatures.join(pending.joinable, "doc").select(
            "doc", "signature", "node"
        )
    return stage(
        reduce(DataFrame.union, edges)
        .groupBy("doc", "linked")
        .agg(F.sum("company").alias("company"))
    )


def _assign_child_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Assign documents to nodes ``LEVELS_PER_PASS`` levels down. A node selects 1 / threshold tokens on average."""
    extra_prob, min_branches = math.modf(1 / threshold)
    has_extra_branch = F.pmod("node", F.lit(1 << 20)) < extra_prob * (1 << 20)
    branch = F.explode(
        F.sequence(F.lit(1), int(min_branches) + has_extra_branch.cast("int"))
    )
    hash_index = F.pmod(F.hash("node", "branch"), F.lit(SIGNATURE_LENGTH))
    child_id = F.xxhash64("node", "branch", F.get("signature", hash_index))
    for _ in range(LEVELS_PER_PASS):
        members = (
            members.withColumn("branch", branch)
            .withColumn("node", child_id)
            .drop("branch")
        )
    return members.select("node", "doc")


def _get_shared_node_members(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document nodes, with the node ``size`` and each member's ``sketch``."""
    node_sizes = SideTable.of(
        members.groupBy(F.col("node").alias("key")).count().filter("count > 1")
    )
    shared_members = join_lookup(
        members, F.col("node"), node_sizes, "counted", F.col("doc"), "inner"
    )
    shared_members = shared_members.select(
        "node", "doc", F.col("counted.count").alias("size")
    )
    return stage(shared_members.join(signatures.select("doc", "sketch"), "doc"))


def _with_dissimilar_counts(large_nodes: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Add each node's count of members dissimilar to a seeded pivot (``strangers``) and minimum doc (``linked``).

    A duplicate group fills a node in every tree. These nodes usually have the same minimum, so their edges merge.
    """
    pivot = F.min(
        F.struct(F.xxhash64("node", "doc").alias("lot"), "doc", "sketch")
    ).alias("leader")
    pivots = SideTable.of(large_nodes.groupBy(F.col("node").alias("key")).agg(pivot))
    with_pivot = join_lookup(large_nodes, F.col("node"), pivots, "head", F.col("doc"))
    distance = sum(
        F.expr(f"bit_count(sketch[{n}] ^ head.leader.sketch[{n}])")
        for n in range(SKETCH_WORDS)
    )
    num_dissimilar = F.count_if(distance > join.sketch_distance).alias("strangers")
    node_stats = SideTable.of(
        with_pivot.groupBy(F.col("node").alias("key")).agg(
            num_dissimilar, F.min("doc").alias("linked")
        )
    )
    with_stats = join_lookup(
        large_nodes, F.col("node"), node_stats, "tally", F.col("doc"), "inner"
    )
    return with_stats.select("node", "doc", "size", "tally.linked", "tally.strangers")


def _candidate_groups(signatures: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each candidate ``doc`` with its ``group``, ``n_shingles`` and summed cluster sizes (``company``)."""
    groups = find_component_roots(edges, "doc", "linked").rows.toDF("doc", "group")
    cluster_sizes = edges.groupBy("doc").agg(F.sum("company").alias("company"))
    return stage(
        groups.join(cluster_sizes, "doc").join(
            signatures.select("doc", "n_shingles"), "doc"
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Return star edges from ``id`` to ``linked`` with the same connectivity as comparing all pairs per group.

    Each group is split into blocks, and each block is compared internally and with the group's most
    central document, the anchor. Documents that reach the anchor are already connected to each other.
    In a multi-block group, only the remaining documents are then compared with every block.
    """
    load = F.greatest(
        F.count("*") / join.block_documents, F.sum("n_shingles") / join.block_shingles
    )
    block_count = F.least(F.ceil(load), F.count("*")).cast("int").alias("blocks")
    anchor = F.max(F.struct("company", "doc")).doc
    plans = candidates.groupBy(F.col("group").alias("key"))
    plans = SideTable.of(plans.agg(block_count, anchor.alias("anchor")))
    members = join_lookup(candidates, F.col("group"), plans, "plan", F.col("doc"))
    members = members.select(
        "doc", "group", "plan.blocks", F.expr("doc = plan.anchor").alias("is_anchor")
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.pmod(F.hash("doc"), F.col("blocks"))
    blocks = F.when(F.col("is_anchor"), all_blocks).otherwise(F.array(block))
    intra_block_edges = _compare_tiles(
        members, F.transform(blocks, lambda b: _tile_id(b, b)), texts, join
    )

    split_members = members.filter("blocks > 1").join(
        intra_block_edges.select("doc", "reaches_anchor").distinct(), "doc"
    )
    unanchored = split_members.filter("NOT reaches_anchor").join(
        candidates.select("doc", "n_shingles"), "doc"
    )
    unanchored_plans = SideTable.of(
        unanchored.groupBy(F.col("group").alias("key")).agg(block_count)
    )
    if unanchored_plans.is_empty:
        return intra_block_edges
    # Documents not connected to the anchor get negative block ids.
    unanchored_block = -1 - F.pmod(F.hash("doc"), F.col("rest.blocks"))
    doc_block = F.when(F.col("reaches_anchor"), block).otherwise(unanchored_block)
    max_block = F.when(F.col("reaches_anchor"), -1).otherwise(F.col("blocks") - 1)
    tiles = F.transform(
        F.sequence(-F.col("rest.blocks"), max_block), lambda b: _tile_id(doc_block, b)
    )
    split_members = join_lookup(
        split_members, F.col("group"), unanchored_plans, "rest", F.col("doc"), "inner"
    )
    return intra_block_edges.union(_compare_tiles(split_members, tiles, texts, join))


def _tile_id(left_block: Column, right_block: Column) -> Column:
    return F.xxhash64(
        "group", F.least(left_block, right_block), F.greatest(left_block, right_block)
    )


def _compare_tiles(
    members: DataFrame, tiles: Column, texts: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        sets = shingle_sets(tile["text"].combine_chunks(), join.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        numerator, denominator = (
            Fraction(join.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        is_similar = intersection_sizes(sets) * np.int64(
            numerator + denominator
        ) >= numerator * np.add.outer(sizes, sizes)
        roots = label_connected_components(len(sets), *np.nonzero(is_similar))
        reaches_anchor = np.isin(roots, roots[tile["is_anchor"].to_numpy()])
        root_ids = tile["id"].take(roots)
        return pa.table(
            {
                "doc": tile["doc"],
                "id": tile["id"],
                "linked": root_ids,
                "reaches_anchor": reaches_anchor,
            }
        )

    assignments = SideTable.of(members.select("doc", "is_anchor", tiles.alias("tiles")))
    member_texts = texts.join(assignments.joinable, "doc")
    by_tile = member_texts.select(
        F.explode("tiles").alias("tile"), "doc", "id", "is_anchor", "text"
    ).groupBy("tile")
    return stage(
        by_tile.applyInArrow(
            compare_tile, "doc long, id long, linked long, reaches_anchor boolean"
        )
    )


def _compute_signatures(
    join: ChosenPathJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], SIGNATURE_BATCH_BYTES):
            sets = shingle_sets(batch["text"][row_slice], join.shingle_words)
            signatures = minhash_signatures(sets, SIGNATURE_LENGTH, join.seed)
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice],
                    "doc": batch["doc"][row_slice],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "signature": pa.array(list(signatures.view(np.int32))),
                    "sketch": pa.array(list(four_bit_sketches(signatures))),
                }
            )


def _compare_sketches(
    join: ChosenPathJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each small node, flattening many nodes into one array."""
    for batch in batches:
        for start in range(0, len(batch), NODE_BATCH_SIZE):
            nodes = batch["members"][start : start + NODE_BATCH_SIZE]
            docs, sketches = nodes.flatten().flatten()
            node_ids = np.repeat(
                np.arange(len(nodes)), pc.list_value_length(nodes).to_numpy()
            )
            order = np.lexsort((docs.to_numpy(), node_ids))
            docs = docs.to_numpy()[order]
            sketches = sketches.flatten().to_numpy().view(np.uint64)
            sketches = sketches.reshape(-1, SKETCH_WORDS)[order]
            num_following = (
                np.searchsorted(node_ids, node_ids, "right")
                - 1
                - np.arange(len(node_ids))
            )
            pairs = []
            for offset in range(1, num_following.max() + 1):
                left = np.flatnonzero(num_following >= offset)
                left = left[
                    np.bitwise_count(sketches[left] ^ sketches[left + offset]).sum(
                        axis=1
                    )
                    <= join.sketch_distance
                ]
                pairs.append((left, left + offset))
            roots = label_connected_components(
                len(docs), *np.concatenate(pairs, axis=1)
            )
            cluster_sizes = np.bincount(roots)[roots]
            yield pa.record_batch(
                {"doc": docs, "linked": docs[roots], "company": cluster_sizes}
            ).filter(cluster_sizes > 1)
