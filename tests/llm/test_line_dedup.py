"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import line_dedup, queries, sql
from gradeloom.llm.frames import ADAPTIVE_JOIN_CONF
from gradeloom.llm.line_dedup import dedup_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_random_words,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table, get_physical_plan


def deduplicate_brute_force(docs, threshold):
    seen_word_sets = []
    for doc_id, text in sorted(docs):
        kept_lines, removed_positions = [], []
        for position, line in enumerate(text.split("\n")):
            words = set(split_words(line))
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_positions.append(position)
            else:
                kept_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, "\n".join(kept_lines), removed_positions


def test_report_matches_reference_sql(spark, corpus, corpus_sql):
    assert_same_table(
        queries.deduplicated_lines(spark, corpus), corpus_sql(sql.REMAINING_LINES)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_splitting_skewed_tokens_and_duplicate_groups_preserves_matches(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(line_dedup, "LONG_LIST", 4)
    monkeypatch.setattr(line_dedup, "LANE_POSTINGS", 12)
    rng = random.Random(1)
    vocabulary = generate_random_words(rng, 22)
    passage = generate_random_words(rng, 30)
    lines = [" ".join(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(500)]
    lines += [
        replace_random_words(rng, passage[: rng.randint(24, 30)], rng.randint(0, 7))
        for _ in range(300)
    ]
    rng.shuffle(lines)
    docs = [(i - 50, "\n".join(lines[i::100])) for i in range(100)]
    assert_same_rows(
        dedup_lines(table(spark, docs), float(threshold)),
        deduplicate_brute_force(docs, threshold),
    )


def test_detects_posting_list_just_over_length_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LONG_LIST", 6)
    lengths = []
    original_lane_counts = line_dedup._lane_counts

    def spy_lane_counts(long_lists, postings):
        lengths.extend(row.length for row in long_lists.collect())
        return original_lane_counts(long_lists, postings)

    monkeypatch.setattr(line_dedup, "_lane_counts", spy_lane_counts)
    # Repeat each line's second word to make it more frequent, so the first word becomes the prefix token.
    lines = [
        word + f" filler{n}" * 20
        for word, count in [("six", 6), ("seven", 7)]
        for n in range(count)
    ]
    docs = list(enumerate(lines))
    assert_same_rows(
        dedup_lines(table(spark, docs)), deduplicate_brute_force(docs, Fraction(4, 5))
    )
    assert lengths == [7]


def test_handles_edge_case_rows(spark):
    long_line = [f"w{i}" for i in range(20_000)]
    many_lines = "\n".join(f"line{i % 15_000}" for i in range(20_000))
    cases = [
        (1, "a b c d\n\n \t\na b c d e\nd\tc b a a\r", "a b c d\n\n \t", [3, 4]),
        (2, "a b c\nA B C D", "a b c\nA B C D", []),
        (3, "a b c d e f", "", [0]),
        (4, None, None, []),
        (5, "", "", []),
        (6, "twice\ntwice", "twice", [1]),
        (6, "twice\ntwice", "twice", [1]),
        (None, "a b c\nunnamed", "unnamed", [0]),
        (7, " ".join(long_line), " ".join(long_line), []),
        (8, " ".join(long_line[4000:]), "", [0]),
        (9, " ".join(long_line[:15_999]), " ".join(long_line[:15_999]), []),
        (
            2**63 - 1,
            many_lines,
            many_lines[: many_lines.rindex("\nline0")],
            list(range(15_000, 20_000)),
        ),
    ]
    conflicting_columns = "doc kept key line line_no token size"
    rows = dedup_lines(
        add_conflicting_columns(
            table(spark, [case[:2] for case in cases]),
            f"{conflicting_columns} removed_lines",
        )
    ).collect()
    actual = [(row.doc_id, row.text, row.removed_lines) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        [(case[0], *case[2:]) for case in cases], key=repr
    )
    assert_conflicting_columns_preserved(rows, conflicting_columns)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).isEmpty()


def test_matches_lines_across_short_line_bitmap_threshold(spark):
    rng = random.Random(2)
    passages = [
        generate_random_words(rng, line_dedup.SHORT_LINE_THRESHOLD + 10)
        for _ in range(10)
    ]
    prefixes = [
        rng.choice(passages)[: line_dedup.SHORT_LINE_THRESHOLD + rng.randint(-10, 10)]
        for _ in range(150)
    ]
    docs = [
        (doc_id, replace_random_words(rng, words, rng.randint(0, 8)))
        for doc_id, words in enumerate(prefixes)
    ]
    assert_same_rows(
        dedup_lines(table(spark, docs)), deduplicate_brute_force(docs, Fraction(4, 5))
    )


def test_small_input_uses_shuffled_hash_join_and_preserves_session_conf(
    spark, monkeypatch
):
    plans = []
    original_open_pairs = line_dedup._LineJoin._open_pairs
    original_conf = spark.conf.getAll

    def spy_open_pairs(*args):
        pairs = original_open_pairs(*args)
        pairs.collect()
        plans.append(get_physical_plan(pairs))
        return pairs

    monkeypatch.setattr(line_dedup._LineJoin, "_open_pairs", spy_open_pairs)
    docs = [(1, "a b c d e"), (2, "a b c d\nf g")]
    assert_same_rows(
        dedup_lines(table(spark, docs), join_passes=1),
        deduplicate_brute_force(docs, Fraction(4, 5)),
    )
    assert "ShuffledHashJoin" in plans[0]
    assert all(
        spark.conf.getAll.get(key) == original_conf.get(key)
        for key in ADAPTIVE_JOIN_CONF
    )


def test_frequency_levels_match_word_counts(spark):
    counts = {f"word{i}": 1 << i for i in range(1, 12)}
    lines_df = spark.createDataFrame(
        [(" ".join([word] * count),) for word, count in counts.items()], "text string"
    )
    levels = line_dedup._compute_frequency_levels(lines_df, 1 << 18)
    buckets = (
        spark.range(1)
        .select(
            *(F.xxhash64(F.lit(word)).bitwiseAND(len(levels) - 1) for word in counts)
        )
        .first()
    )
    expected = {
        bucket: line_dedup.LEVELS_PER_DOUBLING * doublings
        for doublings, bucket in enumerate(buckets, 1)
    }
    assert {bucket: level for bucket, level in enumerate(levels) if level} == expected
