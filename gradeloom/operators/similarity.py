"""Exact set similarity join.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). When each set's tokens are sorted by ascending frequency, similar sets must have overlapping
prefixes. Only prefix tokens are used as join keys, so a token common to all sets adds no candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.runtime import materialize

MAX_ARRAY_TOKENS = 10_000
SETS_PER_BLOCK = 1_000
PAIR_COLUMNS = ("set_a", "set_b", "shared", "similarity")


def find_similar_sets(
    members: DataFrame,
    set_id_column: str,
    token_columns: Sequence[str],
    threshold: Fraction,
    min_size: int = 1,
    max_array_tokens: int = MAX_ARRAY_TOKENS,
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with a Jaccard similarity of at least ``threshold``.

    ``members`` has one row per set and token; ``shared`` is the intersection size. Sets with fewer than
    ``min_size`` tokens are ignored. Sets larger than ``max_array_tokens`` are never collected into an
    array; their intersections are counted with a join.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(
        members.select(F.col(set_id_column).alias("id"), *token_columns)
    )
    frequencies = members.groupBy(*token_columns).agg(F.count("*").alias("frequency"))
    vocabulary = materialize(
        frequencies.withColumn("token", F.monotonically_increasing_id())
    )
    set_sizes = members.groupBy("id").agg(F.count("*").alias("size"))
    eligible_sizes = materialize(set_sizes.filter(F.col("size") >= min_size))
    tokens = members.join(eligible_sizes, "id").join(vocabulary, list(token_columns))
    tokens = tokens.select("id", "size", "token", "frequency")

    pairs = _find_array_pairs(
        tokens.filter(F.col("size") <= max_array_tokens), threshold
    )
    if eligible_sizes.filter(F.col("size") > max_array_tokens).isEmpty():
        return pairs
    return pairs.unionByName(_find_large_set_pairs(tokens, threshold, max_array_tokens))


def _find_array_pairs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate identical sets, compare their representatives, then expand the matches to all duplicates."""
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "token")))
    sets = materialize(
        tokens.groupBy("id", "size").agg(tokens_by_frequency.alias("tokens"))
    )
    distinct_sets = materialize(
        sets.groupBy("tokens", "size").agg(F.min("id").alias("id"))
    )
    with_representative = sets.join(
        distinct_sets.select("tokens", F.col("id").alias("original")), "tokens"
    )

    token_arrays = distinct_sets.select(
        "id", "size", F.col("tokens.token").alias("tokens")
    )
    overlaps = (
        _find_candidate_pairs(distinct_sets, threshold)
        .join(_suffix_columns(token_arrays, "a"), "id_a")
        .join(_suffix_columns(token_arrays, "b"), "id_b")
        .withColumn(
            "shared", F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
        )
    )
    self_pairs = distinct_sets.select("id", "id", "size", F.lit(1.0)).toDF(
        *PAIR_COLUMNS
    )
    id_mapping = with_representative.select("original", "id")
    return (
        _filter_by_similarity(overlaps, threshold)
        .unionByName(self_pairs)
        .join(_suffix_columns(id_mapping, "a"), F.col("set_a") == F.col("original_a"))
        .repartition("id_a")
        .join(_suffix_columns(id_mapping, "b"), F.col("set_b") == F.col("original_b"))
        .filter("set_a != set_b OR id_a < id_b")
        .select(
            F.least("id_a", "id_b"), F.greatest("id_a", "id_b"), "shared", "similarity"
        )
        .toDF(*PAIR_COLUMNS)
    )


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs whose first two shared tokens occur early enough for the pair to reach the threshold."""

    def explode_prefix(min_overlap_ratio: Fraction) -> DataFrame:
        prefix_length = (
            F.col("size") - _ceil_multiply(F.col("size"), min_overlap_ratio) + 2
        ).cast("int")
        prefix_tokens = F.posexplode(F.slice("tokens", 1, prefix_length)).alias(
            "skipped", "entry"
        )
        return sets.select("id", "size", prefix_tokens).select(
            "id", "size", "skipped", "entry.*"
        )

    min_overlap = _ceil_multiply(
        F.col("size_a") + F.col("size_b"), threshold / (1 + threshold)
    )
    max_overlap = (
        F.least(
            F.col("size_a") - F.col("skipped_a"), F.col("size_b") - F.col("skipped_b")
        )
        + 1
    )
    return (
        _join_on_token(
            explode_prefix(2 * threshold / (1 + threshold)),
            explode_prefix(threshold),
            threshold,
        )
        .filter(max_overlap >= min_overlap)
        .groupBy("id_a", "id_b", F.least(min_overlap, F.lit(2)).alias("hits_needed"))
        .count()
        .filter("count >= hits_needed")
        .select("id_a", "id_b")
    )


def _find_large_set_pairs(
    tokens: DataFrame, threshold: Fraction, max_array_tokens: int
) -> DataFrame:
    candidate_tokens = tokens.filter(
        F.col("size") >= _ceil_multiply(F.lit(max_array_tokens), threshold)
    )
    shared_tokens = _join_on_token(
        candidate_tokens, tokens.filter(F.col("size") > max_array_tokens), threshold
    )
    overlaps = shared_tokens.groupBy("id_a", "id_b", "size_a", "size_b").agg(
        F.count("*").alias("shared")
    )
    return _filter_by_similarity(overlaps, threshold)


def _join_on_token(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join sets of compatible size on token, salting frequent tokens to avoid skew."""
    num_blocks = F.ceil(F.col("frequency") / SETS_PER_BLOCK)
    a = _suffix_columns(
        smaller.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1))),
        "a",
    )
    b = _suffix_columns(
        larger.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks)), "b"
    )
    return (
        a.join(b, F.expr("token_a = token_b AND block_a = block_b"))
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(F.col("size_a") >= _ceil_multiply(F.col("size_b"), threshold))
    )


def _filter_by_similarity(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    intersection_size = F.col("shared")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    ordered_ids = [F.least("id_a", "id_b"), F.greatest("id_a", "id_b")]
    similar_pairs = pairs.filter(
        intersection_size >= _ceil_multiply(union_size, threshold)
    )
    return similar_pairs.select(
        *ordered_ids, intersection_size, intersection_size / union_size
    ).toDF(*PAIR_COLUMNS)


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(count * ratio)`` with integer arithmetic so rounding cannot drop pairs at the threshold."""
    scaled = count.cast("long") * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
