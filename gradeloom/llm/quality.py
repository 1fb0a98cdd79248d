"""Quality filters with thresholds derived from the corpus.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a
code site. Each (language, source) group therefore gets its own outlier thresholds (Tukey fences),
based on the quartiles of its documents. Quartiles are estimated from logarithmic histograms (Masson
et al., "DDSketch", 2019) stored as plain rows. Sketches merge by summing counts, so they can be saved
and combined across crawls, and the result is independent of partitioning. Uses only built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.llm.frames import (
    SideTable,
    literal_table,
    join_lookup,
    stage,
    unique_column_name,
)
from gradeloom.llm.text import has_word, let, split_lines, split_words
from gradeloom.runtime import frees_scratch

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Ratio between adjacent buckets, which bounds the relative error of a quantile at 1%.
BUCKET_GROWTH = 1.02
# Values at or below this fall into the lowest bucket.
MIN_BUCKET_VALUE = 1e-6


@dataclass(frozen=True)
class Rule:
    """An outlier rule on the ratio of two counts, with fences ``reach`` IQRs beyond the quartiles.

    ``least_spread`` is a floor on the interquartile range (IQR). Without it, a group where most
    documents have no symbols would reject every document that has one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False
    reach: float = 3.0

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.8, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.08),
    Rule("capitals", "n_capitals", "word_chars", least_spread=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
)


@frees_scratch
def judge_quality(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
    min_documents: int = 30,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Compute quality metrics and per-group fences, then add ``failed_rules`` and ``kept``.

    The result contains the ``carry`` columns (all by default) and those added by ``measure_quality``.
    Omit the text column from ``carry`` to avoid materializing it between the two passes.

    A null language or source forms its own group. Groups with fewer than ``min_documents`` documents
    fall back to language-level fences, then to corpus-level fences if the language is also too small.
    Null and empty texts fail the base rules, and texts are never truncated. Fences are inclusive.
    Duplicate rows are each counted and get the same verdict.
    """
    group_column = unique_column_name(docs, "quality_group")
    with_group_df = docs.withColumn(
        group_column, quality_group(language_column, source_column)
    )
    metrics_df = measure_quality(with_group_df, text_column)
    if carry is not None:
        metrics_df = metrics_df.select(
            *dict.fromkeys([*carry, group_column, *COUNT_COLUMNS, "base_failed"])
        )
    metrics_df = stage(metrics_df)
    fences_df = compute_fences(
        build_quality_sketch(metrics_df, F.col(group_column), rules),
        rules,
        min_documents,
    )
    return apply_fences(metrics_df, F.col(group_column), fences_df, rules).drop(
        group_column
    )


def quality_group(
    language_column: str = "lang", source_column: str = "source"
) -> Column:
    language, source = (
        F.col(name).cast("string") for name in (language_column, source_column)
    )
    return F.struct(language.alias("lang"), source.alias("source"))


def measure_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and a ``base_failed`` flag (under 10 words, or over 20% repeated words).

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    A word is repeated if it is part of a 5-gram that occurs more than once in the text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def compute_counts(words_and_lines: Column) -> Column:
        words = words_and_lines[0]
        lines = words_and_lines[1]
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    counts_column = unique_column_name(docs, "counts")
    df = docs.withColumn(
        counts_column,
        let(
            F.array(split_words(text), F.filter(split_lines(text), has_word)),
            compute_counts,
        ),
    )
    df = df.withColumns(
        {name: F.col(counts_column)[name].cast("long") for name in COUNT_COLUMNS}
    ).drop(counts_column)
    return df.withColumn(
        "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    )


def build_quality_sketch(
    metrics_df: DataFrame, group: Column, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the ``count`` of documents passing the base rules per ``group``, ``rule`` and ``bucket``.

    Sketches are mergeable: the union of two sketches is a sketch of the combined corpora.
    """
    rule_values = F.array(
        *(
            F.struct(F.lit(rule.name).alias("rule"), rule.value.alias("value"))
            for rule in rules
        )
    )
    values_df = metrics_df.filter("NOT base_failed").select(
        group.alias("group"), F.inline(rule_values)
    )
    bucket = F.ceil(
        F.ln(F.greatest("value", F.lit(MIN_BUCKET_VALUE))) / math.log(BUCKET_GROWTH)
    )
    return values_df.groupBy("group", "rule", bucket.alias("bucket")).count()


def compute_fences(
    sketch_df: DataFrame, rules: Sequence[Rule] = RULES, min_documents: int = 30
) -> DataFrame:
    """Return the ``lower`` and ``upper`` fences per ``group`` and ``rule``, and the ``scope`` they were fitted on."""
    sketch_df = stage(sketch_df)
    language_key = F.struct("group.lang", "rule")
    group_df = stage(_quartiles(sketch_df, F.struct("group", "rule"), "source")).select(
        "key.*", F.col("found").alias("own")
    )
    with_language_df = join_lookup(
        group_df,
        language_key,
        SideTable.of(_quartiles(sketch_df, language_key, "language")),
        "wider",
        F.col("group"),
    )
    # Corpus-level quartiles have one row per rule, so they are safe to broadcast.
    corpus_df = F.broadcast(
        _quartiles(sketch_df, F.col("rule"), "corpus").toDF("rule", "overall")
    )
    quartiles = F.coalesce(
        *(
            F.when(F.col(f"{name}.documents") >= min_documents, F.col(name))
            for name in ("own", "wider.found")
        ),
        "overall",
    )
    params = [
        (rule.name, rule.least_spread, rule.two_sided, rule.reach) for rule in rules
    ]
    params = literal_table(
        sketch_df.sparkSession,
        params,
        "rule string, spread double, two_sided boolean, reach double",
    )
    quartiles_df = with_language_df.join(corpus_df, "rule").select(
        "group", "rule", quartiles.alias("q")
    )
    margin = F.col("reach") * F.greatest(F.col("q.third") - F.col("q.first"), "spread")
    return quartiles_df.join(F.broadcast(params), "rule").select(
        "group",
        "rule",
        "q.scope",
        F.when(F.col("two_sided"), F.col("q.first") - margin).alias("lower"),
        (F.col("q.third") + margin).alias("upper"),
    )


def apply_fences(
    df: DataFrame, group: Column, fences_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Check each document's metrics against its group's fences. Groups without fences use only the base rules."""
    lookup = fences_df.groupBy(F.col("group").alias("key"))
    lookup = SideTable.of(
        lookup.agg(
            F.sort_array(F.collect_list(F.struct("rule", "lower", "upper"))).alias(
                "fences"
            )
        )
    )
    lookup_column = unique_column_name(df, "fences")
    values = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.value))
    )
    violations = F.filter(
        F.col(lookup_column).fences,
        lambda f: (values[f.rule] < f["lower"]) | (values[f.rule] > f["upper"]),
    )
    failed = F.coalesce(F.transform(violations, lambda fence: fence.rule), F.array())
    checked_df = join_lookup(
        df, group, lookup, lookup_column, F.struct(*COUNT_COLUMNS)
    ).withColumn("failed_rules", failed)
    return checked_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    ).drop(lookup_column)


def _quartiles(sketch_df: DataFrame, key: Column, scope: str) -> DataFrame:
    """Merge sketches by ``key`` and estimate quartiles. Each window partition holds only one sketch's buckets."""
    merged_df = sketch_df.groupBy(key.alias("key"), "bucket").agg(
        F.sum("count").alias("count")
    )
    key_window = Window.partitionBy("key")
    cumulative_share = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(F.when(F.col("share") >= probability, F.col("bucket")))
        return 2 * F.pow(F.lit(BUCKET_GROWTH), bucket) / (BUCKET_GROWTH + 1)

    stats = F.struct(
        F.lit(scope).alias("scope"),
        F.sum("count").alias("documents"),
        estimate_quantile(0.25).alias("first"),
        estimate_quantile(0.75).alias("third"),
    )
    return (
        merged_df.withColumn("share", cumulative_share)
        .groupBy("key")
        .agg(stats.alias("found"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, pos: F.struct(ngram.alias("window"), pos.alias("at")),
            )
        )
        starts = F.sort_array(let(sorted_ngrams, find_duplicate_starts))
        return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
            let(starts, sum_span_lengths)
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(ngrams, i - 1).window == ngram.window) | (
                F.get(ngrams, i + 1).window == ngram.window
            )

        return F.filter(ngrams, is_duplicate).at

    def sum_span_lengths(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    offsets = range(1, REPEAT_WINDOW)
    return let(
        F.transform(
            first_words,
            lambda word, i: F.concat_ws(" ", word, *(words[i + j] for j in offsets)),
        ),
        count_covered_words,
    )
