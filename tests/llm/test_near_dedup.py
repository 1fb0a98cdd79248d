"""Tests for the chosen-path near-duplicate join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gradeloom.llm import queries, sql
from gradeloom.llm.components import label_connected_components
from gradeloom.llm.near_dedup import (
    ChosenPathJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from gradeloom.llm.shingles import intersection_sizes, minhash_signatures, shingle_sets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_random_words,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, assert_same_table, find_connected_components


def get_shingles(text, size):
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def deduplicate_brute_force(docs):
    shingles = {doc_id: get_shingles(text, 5) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components([*edges, *zip(shingles)])
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def test_report_matches_reference_sql(spark, corpus, corpus_sql):
    assert_same_table(
        queries.document_duplicates(spark, corpus), corpus_sql(sql.DOCUMENT_GROUPS)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_large_groups_chains_and_shared_passages_preserves_matches(spark):
    rng = random.Random(2)
    original, passage, chain = (
        generate_random_words(rng, count) for count in (150, 80, 700)
    )
    texts = [
        replace_random_words(rng, original, rng.choice([0, 1, 1, 2, 3, 4, 5]))
        for _ in range(150)
    ]
    texts += [" ".join(passage + generate_random_words(rng, 40)) for _ in range(100)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 8)]
    rng.shuffle(texts)
    join = ChosenPathJoin(recall=0.999, leaf_size=8, block_documents=10)
    assert_same_rows(
        near_duplicate_groups(table(spark, enumerate(texts)), join),
        deduplicate_brute_force(enumerate(texts)),
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng, texts = random.Random(3), []
    for prefix_length in [84] * 400 + [83] * 100:
        words = generate_random_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    duplicate_ids = [
        row.doc_id
        for row in near_duplicate_groups(table(spark, enumerate(texts))).collect()
        if not row.kept
    ]
    assert len(duplicate_ids) >= 0.99 * 400
    assert max(duplicate_ids) < 800


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    cases = [
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \t\n", 0, 3, True),
        (5, "Two  WORDS", 1, -4, False),
        (-4, "two\nwords", 1, -4, True),
        (None, "two words", 1, None, True),
        (6, "É", 1, 6, True),
        (7, "é", 1, 7, True),
        (7, "é", 1, 7, True),
        (8, long_text, 199_996, 8, True),
        (2**63 - 1, f"another start {long_text}", 199_998, 8, False),
        (9, long_text[: long_text.index(" w20004 ")], 20_000, 9, True),
    ]
    docs = add_conflicting_columns(
        table(spark, [case[:2] for case in cases]), "id doc node kept component_id"
    )
    assert_same_rows(
        near_duplicate_groups(docs), [(case[0], *case[2:]) for case in cases]
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = add_conflicting_columns(
        table(spark, [(2, "same text"), *[(1, "same text")] * 2, (None, None)]),
        "copy kept",
    )
    rows = drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id for row in rows), key=str) == [1, None]
    assert_conflicting_columns_preserved(rows, "copy kept")


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_counts_and_intersection_sizes_are_exact(size):
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices(["a", "A", "b\t", "ç", "\nd"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    expected = [get_shingles(text, size) for text in texts]
    actual = shingle_sets(pa.array(texts), size)
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    assert np.array_equal(
        intersection_sizes(actual),
        np.triu([[len(a & b) for b in expected] for a in expected], 1),
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    words = generate_random_words(random.Random(4), 1000)
    shingles = shingle_sets(pa.array([" ".join(words), " ".join(words[:700])]), 3)
    left_signature, right_signature = minhash_signatures(shingles, 4096, seed=0)
    assert np.mean(left_signature == right_signature) == pytest.approx(0.7, abs=0.03)


def test_tree_and_pass_counts_grow_with_depth_recall_and_input_size():
    join = ChosenPathJoin()
    assert join.trees(3) < join.trees(12) < ChosenPathJoin(recall=0.9999).trees(12)
    assert join.passes(100) < join.passes(10**10)


def test_labels_local_components_with_minimum_row_index():
    src, dst = np.random.default_rng(5).integers(0, 500, (2, 400))
    expected = find_connected_components(
        [*zip(src.tolist(), dst.tolist()), *zip(range(500))]
    )
    assert dict(enumerate(label_connected_components(500, src, dst))) == expected
