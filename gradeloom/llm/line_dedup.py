"""Remove near-duplicate lines using an exact set-similarity join.

The join is PPJoin (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
When each line's tokens are sorted by ascending frequency, two similar lines must share a token in
their prefixes. Candidate pairs go through length, positional and bitmap filters (Sandes et al.,
2017), none of which produce false negatives, and are then verified against their full word sets.
Words are represented by their 64-bit hashes.

A line only needs one earlier match, so duplicate groups are never expanded into pairs: identical
sets are deduplicated by an aggregation, and lines that match the head of a long posting list are
marked as known duplicates (``settled``) before the join and are not compared with each other in it.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields, replace
from fractions import Fraction
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.frames import (
    SideTable,
    literal_array,
    join_lookup,
    join_lookup_salted,
    measured_joins,
    stage,
    unique_column_name,
)
from gradeloom.llm.text import has_word, let, split_lines, split_line
from gradeloom.runtime import frees_scratch

# Posting lists longer than this are first compared with their heads: the earliest and the most duplicated line.
LONG_LIST = 256
# Target number of postings per task for one token; longer lists are salted.
LANE_POSTINGS = 2048
# Number of frequency levels added each time a word's count doubles.
LEVELS_PER_DOUBLING = 2
# Words are counted in rows of 2 ** ROW_BITS hash buckets, so a task's counters stay in the CPU cache.
ROW_BITS = 3
# Frequency tables with more buckets than this are not inlined in the query plan.
MAX_LITERAL_CELLS = 1024
# A 64-bit bitmap distinguishes unrelated lines of up to this many words; longer lines use 128 bits.
SHORT_LINE_THRESHOLD = 72
# Spark's xxhash64 of the empty string, as an unsigned integer.
EMPTY_HASH = xxhash.xxh64_intdigest(b"", seed=42)


@frees_scratch
def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    join_passes: int = 2,
    rarity_bits: int = 18,
) -> DataFrame:
    """Remove from each text the lines whose word set is similar to that of any earlier line.

    Lines are split on ``\\n`` and ordered by document id, then position; the earlier line may be in the
    same document, and may itself be removed. Lines are similar if their Jaccard similarity is at least
    ``threshold``, with words compared exactly. Every row is returned, with ``removed_lines`` (zero-based
    positions). The join is split into ``join_passes`` passes to reduce peak disk usage. Words are counted
    in ``2 ** rarity_bits`` hash buckets; more buckets mean fewer candidate pairs for a large vocabulary.
    Neither setting affects the result.

    Lines without words are always kept, so null and empty texts are unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash; rows with the same id and text are treated as
    one document and get the same result. Texts and lines are never truncated for comparison.
    """
    if not 0 < threshold <= 1 or join_passes < 1:
        raise ValueError("threshold must be in (0, 1] and join_passes at least 1")
    text = F.col(text_column)
    doc_key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"))
    texts = docs.select(doc_key.alias("doc"), text.alias("text"))
    line_join = _LineJoin.over(
        texts, Fraction(threshold).limit_denominator(10_000), rarity_bits
    )
    unique_by_doc = line_join.novel_lines(join_passes).groupBy(
        F.col("doc").alias("key")
    )
    temp_col = unique_column_name(docs, "kept")
    kept_lines = stage(
        unique_by_doc.agg(F.collect_list("line_no").alias("line_nos")).select(
            F.struct("*").alias(temp_col)
        )
    )

    joined = docs.join(kept_lines, doc_key == F.col(temp_col).key, "left")
    rewritten = _rebuild_text(text, F.coalesce(F.col(temp_col).line_nos, F.array()))
    outputs = {
        text_column: F.col(temp_col).text,
        "removed_lines": F.coalesce(F.col(temp_col).removed, F.array()),
    }
    return joined.withColumn(temp_col, rewritten).withColumns(outputs).drop(temp_col)


@dataclass(frozen=True)
class _Posting:
    """Columns from one side of a join that the candidate filters use."""

    line: Column
    folded: Column
    upper: Column
    size: Column
    position: Column

    @classmethod
    def named(cls, alias: str) -> _Posting:
        return cls(*(F.col(f"{alias}.{field.name}") for field in fields(cls)))

    @classmethod
    def packed(cls, alias: str) -> _Posting:
        """Unpack the columns of a join side produced by ``_with_join_key``."""
        packed = F.col(f"{alias}.packed")
        position = F.shiftright(packed, 1).bitwiseAND(0x7FFFFFFF)
        return replace(
            cls.named(alias), size=F.shiftright(packed, 32), position=position
        )


@dataclass(frozen=True)
class _LineJoin:
    """Similarity self-join over ``sets``: the distinct word sets, with ``line`` ids in first-occurrence order."""

    texts: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def over(cls, texts: DataFrame, threshold: Fraction, rarity_bits: int) -> _LineJoin:
        lines = texts.select(
            "doc", F.posexplode(split_lines(F.col("text"))).alias("line_no", "text")
        )
        # Spark uses codegen for projections, but interprets any expression inside or below a lambda function.
        tokenized = _with_tokens(
            lines.filter("text != ''"),
            _compute_frequency_levels(lines, 1 << rarity_bits),
        )
        has_null_id = F.col("doc.id").isNull().alias("unnamed")
        occurrence = F.struct(
            has_null_id, "doc", "line_no", "size", "prefix", "folded", "upper"
        )
        distinct_sets = (
            tokenized.select(
                "doc", "line_no", *_compute_line_signature(F.col("tokens"), threshold)
            )
            .groupBy("digest", "second_digest")
            .agg(F.min(occurrence).alias("first"), F.count("*").alias("copies"))
            .select("first.*", "copies")
            .filter("size > 0")
            .drop("unnamed")
        )
        sorted_sets = distinct_sets.orderBy(
            F.asc_nulls_last("doc.id"), "doc.version", "line_no"
        )
        return cls(
            texts,
            stage(sorted_sets.withColumn("line", F.monotonically_increasing_id())),
            threshold,
        )

    def novel_lines(self, num_passes: int) -> DataFrame:
        """Return the sets that are not similar to any set with a lower ``line`` id."""
        heads = F.array_distinct(
            F.array(F.min("line"), F.max_by("line", "copies"))
        ).alias("heads")
        list_stats = (
            _build_postings(self.sets)
            .filter("token < 0")
            .groupBy("token")
            .agg(F.count("*").alias("length"), heads)
        )
        long_lists = SideTable.of(list_stats.filter(F.col("length") > LONG_LIST))
        flagged, salt_counts = self.sets.withColumn("settled", F.lit(False)), None
        if not long_lists.is_empty:
            known_duplicates = self._verified(stage(self._pairs_with_heads(long_lists)))
            flagged = self.sets.join(
                known_duplicates.withColumn("settled", F.lit(True)), "line", "left"
            )
            flagged = flagged.fillna({"settled": False})
            salt_counts = SideTable.of(
                _lane_counts(long_lists.rows, _build_postings(flagged))
            )
        shards = (
            _build_postings(flagged).filter(F.pmod("token", F.lit(num_passes)) == i)
            for i in range(num_passes)
        )
        with measured_joins(self.sets.sparkSession):
            candidates = reduce(
                DataFrame.union,
                [stage(self._open_pairs(shard, salt_counts)) for shard in shards],
            )
        return flagged.filter("NOT settled").join(
            self._verified(candidates.distinct()), "line", "left_anti"
        )

    def _pairs_with_heads(self, long_lists: SideTable) -> DataFrame:
        heads = self.sets.join(
            long_lists.joinable.select("token", F.explode("heads").alias("line")),
            "line",
        )
        position = (F.array_position("prefix", F.col("token")) - 1).alias("position")
        heads = SideTable.of(
            heads.select(
                F.col("token").alias("key"), "line", "size", "folded", "upper", position
            )
        )
        pairs = join_lookup(
            _build_postings(self.sets).alias("own"),
            F.col("token"),
            heads,
            "head",
            F.col("line"),
            "inner",
        )
        posting = _Posting.named("own")
        head = _Posting.named("head")
        pairs = pairs.filter(
            (head.line < posting.line) & self._may_match(posting, head)
        )
        return pairs.select("own.line", F.col("head.line").alias("earlier")).distinct()

    def _open_pairs(
        self, postings: DataFrame, salt_counts: SideTable | None
    ) -> DataFrame:
        """Return the candidate pairs that pass all filters and whose later line is not a known duplicate."""
        probe_salt = index_salt = F.lit(0)
        if salt_counts:
            postings = join_lookup(
                postings, F.col("token"), salt_counts, "lanes", F.col("line")
            )
            probe_salt, index_salt = map(F.explode, _assign_join_salts())
        # The smaller line of a pair needs a higher overlap, so indexing a shorter prefix is enough.
        indexed = postings.filter(
            self._is_enough(F.col("size") - F.col("position"), 2 * F.col("size"))
        )
        # Joining on the larger line's length class does most of the length filtering.
        min_class, max_class = (
            F.floor(F.log2(n))
            for n in ("size", F.col("size") / float(self.threshold) + 0.5)
        )
        probes = _with_join_key(postings, min_class, probe_salt).alias("large")
        index = _with_join_key(
            indexed, F.explode(F.sequence(min_class, max_class)), index_salt
        ).alias("small")
        large = _Posting.packed("large")
        small = _Posting.packed("small")
        is_ordered = (small.size < large.size) | (
            (small.size == large.size) & (small.line < large.line)
        )
        later_is_unresolved = F.expr(
            "IF(large.line > small.line, large.packed, small.packed) & 1 = 0"
        )
        pairs = probes.join(index, "key").filter(
            is_ordered & self._may_match(large, small) & later_is_unresolved
        )
        line_ids = (large.line, small.line)
        return pairs.select(
            F.greatest(*line_ids).alias("line"), F.least(*line_ids).alias("earlier")
        ).distinct()

    def _may_match(self, left: _Posting, right: _Posting) -> Column:
        """Check upper bounds on two lines' overlap, assuming these postings are for their first shared token."""
        total_size = left.size + right.size
        length_bound = F.least(left.size, right.size)
        upper_diff = F.when(
            length_bound > SHORT_LINE_THRESHOLD, left.upper.bitwiseXOR(right.upper)
        ).otherwise(0)
        lower_diff = left.folded.bitwiseXOR(right.folded).bitwiseXOR(upper_diff)
        bitmap_bound = F.shiftright(
            total_size - F.bit_count(lower_diff) - F.bit_count(upper_diff), 1
        )
        position_bound = F.least(left.size - left.position, right.size - right.position)
        return self._is_enough(
            F.least(length_bound, position_bound), total_size
        ) & self._is_enough(bitmap_bound, total_size)

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold in integer arithmetic, given two sets' overlap and the sum of their sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the later line of each pair that meets the threshold, fetching words only for candidate lines."""
        line_ids = pairs.select(
            F.explode(F.array("line", "earlier")).alias("line")
        ).distinct()
        lines_by_doc = self.sets.join(SideTable.of(line_ids).joinable, "line").groupBy(
            "doc"
        )
        line_refs = SideTable.of(
            lines_by_doc.agg(
                F.collect_list(F.struct("line", "line_no")).alias("wanted")
            )
        )
        selected_lines = let(
            split_lines(F.col("text")),
            lambda lines: F.transform(
                "wanted", lambda ref: ref.withField("text", lines[ref.line_no])
            ),
        )
        candidate_lines = self.texts.join(line_refs.joinable, "doc").select(
            F.inline(selected_lines)
        )
        words = _hash_words(F.col("text")).alias("words")
        candidate_lines = stage(
            candidate_lines.select(F.col("line").alias("key"), words).distinct()
        )
        joined = join_lookup_salted(
            pairs, F.col("earlier"), candidate_lines, "other", F.col("line"), "inner"
        )
        joined = joined.join(candidate_lines.withColumnRenamed("key", "line"), "line")
        overlap = F.size("words") - F.size(F.array_except("words", "other.words"))
        is_similar = self._is_enough(overlap, F.size("words") + F.size("other.words"))
        return SideTable.of(
            joined.filter(is_similar).select("line").distinct()
        ).joinable


def _compute_frequency_levels(lines: DataFrame, max_buckets: int) -> bytearray:
    """Compute the log-scaled word frequency of each hash bucket across the corpus.

    The table has a bounded size, so each line's words can be sorted map-side without a shuffle. Hash
    collisions overestimate frequencies, which adds candidates but never loses matches: the filters
    are valid under any token order that is consistent across lines.
    """
    words = lines.select(F.explode(split_line(F.col("text"))).alias("word"))
    columns = range(1 << ROW_BITS)
    totals = F.array(
        *(F.sum(F.shiftright("hit", column).bitwiseAND(1)) for column in columns)
    )
    counts = (
        words.select(
            F.xxhash64("word").bitwiseAND(max_buckets - 1).cast("int").alias("cell")
        )
        .selectExpr(
            f"shiftright(cell, {ROW_BITS}) AS row_no",
            f"shiftleft(1L, cell & {columns[-1]}) AS hit",
        )
        .groupBy("row_no")
        .agg(totals.alias("totals"))
        .select("row_no", F.posexplode("totals").alias("column_no", "count"))
        .filter("count > 0")
        .withColumn("cell", F.shiftleft("row_no", ROW_BITS) + F.col("column_no"))
    )
    frequency_level = F.floor(LEVELS_PER_DOUBLING * F.log2("count"))
    buckets_by_level = sorted(
        counts.groupBy(frequency_level).agg(F.collect_list("cell")).collect()
    )
    num_occupied = sum(len(buckets) for _, buckets in buckets_by_level)
    levels = bytearray(min(max_buckets, 1 << num_occupied.bit_length()))
    for level, buckets in buckets_by_level:
        for bucket in buckets:
            levels[bucket % len(levels)] = level
    return levels


def _hash_words(line: Column) -> Column:
    hashes = F.array_distinct(
        F.transform(split_line(line), lambda word: F.xxhash64(word))
    )
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _with_tokens(lines: DataFrame, levels: bytearray) -> DataFrame:
    """Return each line's location and ``tokens``, passing a large frequency table as a scalar subquery.

    Spark renders every element of a literal whenever it describes or updates a plan, and retains the string.
    """
    table = None
    if len(levels) > MAX_LITERAL_CELLS:
        levels_df = lines.sparkSession.createDataFrame(
            pa.table({"levels": [list(levels)]})
        )
        # Lambda functions cannot reference a subquery. Spark inlines a single-use column, so it is not stored per row.
        lines = lines.withColumn("levels", levels_df.scalar())
        table = F.col("levels")
    return lines.select(
        "doc",
        "line_no",
        _sort_tokens_by_frequency(F.col("text"), levels, table).alias("tokens"),
    )


def _sort_tokens_by_frequency(
    line: Column, levels: bytearray, table: Column | None = None
) -> Column:
    """Encode distinct words as sorted longs, with the frequency level in the top byte and the hash in the rest.

    The levels are inlined in the plan as a literal unless ``table`` provides them as an array column.
    """
    table = literal_array(levels, "long") if table is None else table

    def encode_token(word_hash: Column) -> Column:
        level = F.shiftleft(table[word_hash.bitwiseAND(len(levels) - 1)], 56)
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(level.bitwiseOR(F.shiftrightunsigned(word_hash, 8)), F.lit(0))

    tokens = F.transform(
        F.transform(split_line(line), lambda word: F.xxhash64(word)), encode_token
    )
    # Remove empty strings last, so the removal runs in generated code.
    empty_token = levels[EMPTY_HASH % len(levels)] << 56 | EMPTY_HASH >> 8
    return F.sort_array(F.array_remove(F.array_distinct(tokens), empty_token))


def _compute_line_signature(tokens: Column, threshold: Fraction) -> tuple[Column, ...]:
    """Compute a line's 128-bit digest, size, prefix, and a 128-bit bitmap in which each token toggles one bit.

    ``folded`` is the XOR of the bitmap's two halves; long lines also store the ``upper`` half.
    Prefix tokens are negative only if they are frequent enough to have a long posting list.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = F.size(tokens)
    max_unmatched = F.floor(
        size.cast("long") * (denominator - numerator) / denominator
    ).cast("int")
    frequent_cutoff = math.floor(LEVELS_PER_DOUBLING * math.log2(LONG_LIST)) << 56

    def truncate_token(token: Column) -> Column:
        signed = F.when(
            token >= frequent_cutoff, token.bitwiseOR(-(1 << 31))
        ).otherwise(token.bitwiseAND(0x7FFFFFFF))
        return signed.cast("int")

    def build_bitmap(masks: list[int]) -> Column:
        table = literal_array(masks, "long")
        max_index = len(masks) - 1
        return F.aggregate(
            tokens,
            F.lit(0).cast("long"),
            lambda acc, t: acc.bitwiseXOR(table[t.bitwiseAND(max_index)]),
        )

    bit_masks = [*(1 << position for position in range(63)), -(1 << 63)]
    return (
        F.xxhash64(tokens).alias("digest"),
        F.xxhash64(size, tokens).alias("second_digest"),
        size.alias("size"),
        F.transform(F.slice(tokens, 1, max_unmatched + 1), truncate_token).alias(
            "prefix"
        ),
        build_bitmap(bit_masks).alias("folded"),
        F.when(size > SHORT_LINE_THRESHOLD, build_bitmap([0] * 64 + bit_masks))
        .otherwise(0)
        .alias("upper"),
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("prefix").alias("position", "token")).drop(
        "prefix", "doc", "line_no"
    )


def _with_join_key(
    postings: DataFrame, length_class: Column, salt: Column
) -> DataFrame:
    """Combine token, length class and salt into one numeric join key that Spark can hash or radix sort.

    The ``packed`` column holds the size, the position and, in the lowest bit, the ``settled`` flag.
    """
    packed = F.expr(
        "shiftleft(CAST(size AS long), 32) | shiftleft(CAST(position AS long), 1) | CAST(settled AS long)"
    )
    key = F.expr(
        "shiftleft(CAST(token AS long), 32) ^ shiftleft(length_class, 26) ^ lane"
    ).alias("key")
    salted = postings.withColumn("length_class", length_class).withColumn("lane", salt)
    return salted.select(key, "line", "folded", "upper", packed.alias("packed"))


def _lane_counts(long_lists: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute the number of salts each skewed token needs for ``all`` its postings and for the ``settled`` ones."""
    settled_counts = postings.filter("settled").groupBy("token").count()
    list_stats = long_lists.join(settled_counts, "token", "left").fillna({"count": 0})
    return list_stats.filter(
        (F.col("length") > LANE_POSTINGS) | (F.col("count") > LONG_LIST)
    ).select(
        F.col("token").alias("key"),
        F.ceil(F.col("length") / LANE_POSTINGS).cast("int").alias("all"),
        F.ceil(F.col("count") / LANE_POSTINGS).cast("int").alias("settled"),
    )


def _assign_join_salts() -> tuple[Column, Column]:
    """Return a posting's salt arrays for the probe side and the index side of the join.

    Each non-negative salt joins a subset of all postings with every unresolved one. Each negative salt
    joins every unresolved posting with a subset of the known duplicates. Two known duplicates in a
    salted list are never paired.
    """
    salt_counts = F.col("lanes")
    is_settled = F.col("settled")
    salt = F.pmod(F.hash("line"), salt_counts["all"])
    probe_salts = F.when(
        is_settled | (salt_counts["settled"] == 0), F.array(salt)
    ).otherwise(F.array_append(F.sequence(-salt_counts["settled"], F.lit(-1)), salt))
    index_salts = F.when(
        is_settled, F.array(-1 - F.pmod(F.hash("line"), salt_counts["settled"]))
    ).otherwise(F.sequence(F.lit(0), salt_counts["all"] - 1))
    unsalted = F.when(salt_counts.isNull(), F.array(F.lit(0)))
    return unsalted.otherwise(probe_salts), unsalted.otherwise(index_salts)


def _rebuild_text(text: Column, kept_positions: Column) -> Column:
    """Return a struct of the ``text`` rebuilt from kept and wordless lines, and the ``removed`` line positions."""

    def rewrite(lines: Column) -> Column:
        positions = F.transform(lines, lambda _, pos: pos)

        def drop_lines(removed: Column) -> Column:
            kept_lines = F.transform(
                F.array_except(positions, removed), lambda pos: lines[pos]
            )
            new_text = F.when(F.size(removed) == 0, text).otherwise(
                F.array_join(kept_lines, "\n")
            )
            return F.struct(new_text.alias("text"), removed.alias("removed"))

        return let(
            F.filter(
                F.array_except(positions, kept_positions),
                lambda pos: has_word(lines[pos]),
            ),
            drop_lines,
        )

    return let(split_lines(text), rewrite)
