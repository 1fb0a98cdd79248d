"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

Identical vectors are deduplicated first. In each hash table a vector has one primary bucket and
probes a few more, and it is compared exactly with every vector that hashes to or probes its primary
bucket. The bucket count scales with the data. Buckets that are still oversized are split into
blocks, and each task compares one pair of blocks (a tile). Tasks return link counts and a spanning
star graph per component rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.components import find_component_roots, label_connected_components
from gradeloom.llm.cross_polytope import MIN_WIDTH, CrossPolytopeHash, padded_width
from gradeloom.llm.frames import SideTable, join_lookup, stage
from gradeloom.runtime import frees_scratch

HASH_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CosineJoin:
    """Settings for the cosine similarity join.

    Vectors are linked when their cosine similarity is at least ``threshold``. Enough hash tables are
    used to find a pair at the threshold with probability ``recall``; closer pairs have higher recall.
    ``bucket_size`` is the average number of vectors per primary bucket, and buckets with more than
    ``block_size`` rows are split.
    """

    threshold: float = 0.9
    recall: float = 0.99
    probes: int = 3
    bucket_size: int = 128
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must be in (0, 1)")
        if (
            not 1 <= self.probes <= MIN_WIDTH
            or min(self.bucket_size, self.block_size) < 1
        ):
            raise ValueError(
                f"probes must be from 1 to {MIN_WIDTH}, and sizes at least 1"
            )


@frees_scratch
def near_duplicate_vectors(
    embeddings: DataFrame,
    join: CosineJoin = CosineJoin(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts each directly linked row once, using double-precision cosine similarity.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that id.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never
    linked, and neither are vectors of different lengths. Rows with a null id are kept, with no links
    and a null component. Duplicate rows link to each other, and rows with the same id share a
    component. Other columns are ignored.
    """
    vector = F.col(vector_column)
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col(id_column).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"),
        F.xxhash64(F.size(vector), vector).alias("low"),
    )
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.when(is_valid, digest).alias("key"),
        vector.alias("vector"),
    )
    grouped = df.filter("key IS NOT NULL").groupBy("key")
    unique_df = stage(
        grouped.agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    df = stage(df.select("id", "key"))

    edges = stage(_find_similarity_edges(unique_df, join))
    link_counts = edges.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    linked_vectors = SideTable.of(
        unique_df.join(link_counts, "key", "left")
        .select("key", "id", n_links.alias("n_links"))
        .filter("n_links > 0")
    )
    df = join_lookup(df, F.col("key"), linked_vectors, "point", F.col("id"))
    df = stage(df.select("id", F.col("point.id").alias("linked"), "point.n_links"))
    roots = find_component_roots(
        edges.select("id", "linked").union(df.select("id", "linked")), "id", "linked"
    )

    component_id = F.coalesce("root", "id")
    return df.join(roots.joinable, F.col("id") == F.col("key"), "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _find_similarity_edges(vectors_df: DataFrame, join: CosineJoin) -> DataFrame:
    """Return a row per tile and linked vector: the ``n_links`` first found there and its local root id, ``linked``."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by([("id", "ascending"), ("order", "ascending")]), join
        )

    hashes = {
        width: CrossPolytopeHash.tuned(
            width,
            count / join.bucket_size,
            join.probes,
            join.threshold,
            join.recall,
            join.seed,
        )
        for width, count in _count_vectors_by_width(vectors_df).items()
    }
    schema = vectors_df.withColumn("buckets", F.lit(None).cast("array<long>")).schema
    hashed_df = stage(vectors_df.mapInArrow(partial(_hash_batches, hashes), schema))
    probes_df = hashed_df.select(
        "*", F.posexplode("buckets").alias("probe", "code")
    ).withColumns(
        {
            "table": (F.col("probe") / join.probes).cast("int"),
            "is_resident": F.col("probe") % join.probes == 0,
        }
    )
    probes_df = probes_df.withColumn(
        "bucket", F.struct(F.size("vector").alias("length"), "table", "code")
    )
    num_blocks = F.ceil(F.count("*") / join.block_size).cast("int").alias("blocks")
    hot_buckets = SideTable.of(
        probes_df.groupBy(F.col("bucket").alias("key"))
        .agg(num_blocks)
        .filter("blocks > 1")
    )

    num_blocks = F.coalesce("crowded.blocks", F.lit(1))
    blocks_df = join_lookup(
        probes_df, F.col("bucket"), hot_buckets, "crowded", F.col("key")
    )
    blocks_df = blocks_df.withColumn("block", F.pmod(F.hash("key"), num_blocks))
    blocks_df = blocks_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_key = F.struct(
        "bucket.*",
        F.least("block", "partner").alias("one"),
        F.greatest("block", "partner").alias("other"),
    )
    payload_columns = (
        "key",
        "id",
        "copies",
        "vector",
        "buckets",
        "table",
        "is_resident",
        "block",
        "partner",
    )
    tiles_df = blocks_df.select(
        tile_key.alias("tile"), F.col("key.high").alias("order"), *payload_columns
    )
    return tiles_df.groupBy("tile").applyInArrow(
        compare, "key struct<high: long, low: long>, id long, linked long, n_links long"
    )


def _count_vectors_by_width(vectors_df: DataFrame) -> dict[int, int]:
    """Count vectors by padded width. The result has at most one entry per power of two."""
    totals: dict[int, int] = {}
    for _, max_length, count in (
        vectors_df.groupBy(F.length(F.bin(F.size("vector") - 1)))
        .agg(F.max(F.size("vector")), F.count("*"))
        .collect()
    ):
        totals[padded_width(max_length)] = (
            totals.get(padded_width(max_length), 0) + count
        )
    return totals


def _hash_batches(
    hashes: Mapping[int, CrossPolytopeHash], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique().to_pylist():
            same_length_rows = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length_rows), HASH_BATCH_SIZE):
                chunk = same_length_rows[start : start + HASH_BATCH_SIZE]
                buckets = hashes[padded_width(length)].buckets(
                    _scale_vectors(chunk["vector"])
                )
                yield chunk.append_column(
                    "buckets", pa.array(list(buckets.reshape(len(chunk), -1)))
                )


def _scale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = (
        vectors.flatten().to_numpy(False).astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compare_tile(tile: pa.Table, join: CosineJoin) -> pa.Table:
    vectors = _scale_vectors(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    primary_indices = np.flatnonzero(tile["is_resident"].to_numpy())
    similarities = vectors[primary_indices] @ vectors.T
    similarities /= np.outer(norms[primary_indices], norms)
    in_tile = (
        tile["partner"].to_numpy()[primary_indices, None] == tile["block"].to_numpy()
    )
    targets, queries = np.nonzero((similarities >= join.threshold) & in_tile)
    buckets = (
        tile["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1, join.probes)
    )
    targets, queries = _deduplicate_candidate_pairs(
        primary_indices[targets], queries, buckets, tile["table"][0].as_py()
    )

    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, targets, copies[queries])
    np.add.at(n_links, queries, copies[targets])
    root_ids = tile["id"].take(label_connected_components(len(tile), targets, queries))
    return pa.table(
        {"key": tile["key"], "id": tile["id"], "linked": root_ids, "n_links": n_links}
    ).filter(n_links > 0)


def _deduplicate_candidate_pairs(
    targets: np.ndarray, queries: np.ndarray, buckets: np.ndarray, table: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair in only one bucket of the first hash table where it collides, so it is counted once."""

    def probes_primary(
        query: np.ndarray, target: np.ndarray, table_index: int
    ) -> np.ndarray:
        primary_bucket = buckets[target, table_index, 0]
        return np.logical_or.reduce(
            [probed[query] == primary_bucket for probed in buckets[:, table_index].T]
        )

    for earlier_table in range(table):
        is_new = ~(
            probes_primary(queries, targets, earlier_table)
            | probes_primary(targets, queries, earlier_table)
        )
        targets = targets[is_new]
        queries = queries[is_new]
    is_canonical = (targets < queries) | ~probes_primary(targets, queries, table)
    return targets[is_canonical], queries[is_canonical]
