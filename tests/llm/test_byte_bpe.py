"""Tests that the backtracking encoder produces the same token IDs as tiktoken's merge-based BPE."""

import hashlib
import random
import struct
import unicodedata
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm import byte_bpe, queries
from gradeloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    decode_tokens,
    encode_texts,
    build_matching_tables,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def packed(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark)


@pytest.fixture(scope="module")
def expected(ranks):
    return build_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def encode(ranks):
    return BacktrackingEncoder(*build_matching_tables(ranks), SPLIT_PATTERN).encode


def test_token_digests_match_tiktoken(spark, corpus, corpus_sql, expected):
    def build_expected_row(doc_id, text):
        token_ids = expected(text)
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(packed(token_ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    report_df = queries.token_digests(spark, corpus)
    assert_same_rows(
        report_df,
        [
            build_expected_row(*row)
            for row in collect_sorted_rows(
                corpus_sql("SELECT doc_id, text FROM documents")
            )
        ],
    )
    assert "Exchange" not in get_physical_plan(report_df)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aes't \n\t\x1c\x85\xa0=0é<|>")
)
def test_matches_tiktoken_on_arbitrary_text(encode, expected, text):
    assert encode(text) == packed(expected(text))


def test_matches_tiktoken_on_all_assigned_bmp_characters(encode, expected):
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x10000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    ]
    text = "".join(f"a{character}'s  {character}" for character in assigned_chars)
    assert encode(text) == packed(expected(text))


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "9", "的", "thereth"])
def test_matches_tiktoken_on_long_repeated_sequences(encode, expected, unit):
    assert encode(unit * 5001) == packed(expected(unit * 5001))


@pytest.mark.parametrize("seed", range(10))
def test_vocabularies_with_unordered_ranks_and_unreachable_tokens(seed, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 20)
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"abc", repeat=length)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(candidate_tokens, 70), 256)
    }
    text = "\n".join(
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(300)
    )
    assert BacktrackingEncoder(*build_matching_tables(ranks), SPLIT_PATTERN).encode(
        text
    ) == packed(build_tiktoken_encoder(ranks)(text))


@pytest.mark.parametrize("is_packed", [False, True])
def test_encode_decode_round_trip_handles_edge_case_rows(
    spark, ranks, expected, is_packed
):
    texts = [
        None,
        "",
        " ",
        "\x00",
        "twice",
        "twice",
        "<|endoftext|> 𠮷\r\n",
        "word and another " * 100_000,
    ]
    docs_df = add_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "encoded ids count n_tokens"
    )
    rows = decode_tokens(
        encode_texts(docs_df, ranks, packed=is_packed), ranks
    ).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        expected_ids = expected(row.text or "")
        assert (row.token_ids, row.n_tokens) == (
            packed(expected_ids) if is_packed else expected_ids,
            len(expected_ids),
        )
        assert row.decoded == (row.text or "").encode()
    assert_conflicting_columns_preserved(rows, "encoded ids count")


def test_out_of_vocabulary_ids_decode_to_null(spark):
    cases = [
        ([104, 195], b"h\xc3"),
        ([], b""),
        (None, None),
        ([104, None], None),
        ([-1], None),
        ([256], None),
    ]
    token_ids_df = table(spark, [case[:1] for case in cases], "token_ids array<int>")
    assert_same_rows(decode_tokens(token_ids_df, SINGLE_BYTE_RANKS), cases)


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_tokens(
            encode_texts(table(spark, []), SINGLE_BYTE_RANKS), SINGLE_BYTE_RANKS
        ).collect()
        == []
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        build_matching_tables({b"a": 0})
