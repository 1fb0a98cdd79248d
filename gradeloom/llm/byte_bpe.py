"""Byte-level BPE tokenization using backtracking instead of iterative merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The encoder
greedily takes the longest token at each position and falls back to shorter ones when it is
incompatible with the previous token. Each prefix has a unique encoding, so no position is entered
twice and encoding takes linear time, even for a run of a million letters.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.files import HadoopPath
from gradeloom.llm.batches import slices_by_bytes
from gradeloom.llm.frames import unique_column_name

# Pre-tokenization pattern used to build the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# A task's piece cache and token-pair cache are each cleared when they reach this many entries.
MEMO_ENTRIES = 300_000
MAX_CACHED_PIECE_LENGTH = 64
SLICE_BYTES = 1 << 20
NO_TOKEN = -1


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary file (one base64 token and rank per line) from any filesystem Spark can access.

    Defaults to the multilingual vocabulary in the submitting machine's ``TOKENIZER_DIR``.
    """
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{MULTILINGUAL_RANKS}"
    )
    lines = map(str.split, HadoopPath(spark, path).read_text().strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, encoding each ``pattern`` match separately with no special tokens.

    Ids are returned as an array or, with ``packed``, as little-endian uint32 bytes that training
    data loaders can memory-map. ``round_trip`` also adds ``decoded``, the ids decoded back to bytes.
    Null and empty texts produce no tokens, and long texts are never truncated. Rows are encoded
    independently, so duplicate rows get identical results and no shuffle is needed.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        build_matching_tables(ranks)
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BacktrackingEncoder(*broadcast_tables.value, pattern)
        decode_table = _build_decode_table(encoder.ranks)
        for texts in batches:
            for row_slice in slices_by_bytes(texts, SLICE_BYTES):
                packed_ids = [
                    encoder.encode(text or "") for text in texts[row_slice].to_pylist()
                ]
                ids = _unpack_token_ids(packed_ids)
                fields = {
                    "ids": pa.array(packed_ids) if packed else ids,
                    "count": pc.list_value_length(ids),
                }
                fields["decoded"] = (
                    _decode_token_ids(ids, decode_table)
                    if round_trip
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays(fields.values(), fields.keys())
        # Spark reuses Python workers across tasks, so release the freed buffers Arrow would otherwise retain.
        pa.default_memory_pool().release_unused()

    schema = f"ids {'binary' if packed else 'array<int>'}, count int, decoded binary"
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    encode_udf = F.arrow_udf(encode, schema).asNondeterministic()
    temp_column = unique_column_name(docs, "encoded")
    outputs = {
        "token_ids": F.col(temp_column)["ids"],
        "n_tokens": F.col(temp_column)["count"].cast("long"),
    }
    if round_trip:
        outputs["decoded"] = F.col(temp_column)["decoded"]
    return (
        docs.withColumn(temp_column, encode_udf(F.make_valid_utf8(text_column)))
        .withColumns(outputs)
        .drop(temp_column)
    )


def decode_tokens(
    rows: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, given as an array or packed bytes, into a binary ``decoded`` column.

    The output is binary because a slice of a token sequence may end mid-character. The result is
    null if the input is null or contains a null or out-of-vocabulary id.
    """
    decode_table = rows.sparkSession.sparkContext.broadcast(_build_decode_table(ranks))

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(
            ids if pa.types.is_nested(ids.type) else _unpack_token_ids(ids.to_pylist()),
            decode_table.value,
        )

    return rows.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_column))


def build_matching_tables(
    ranks: Mapping[bytes, int],
) -> tuple[dict[bytes, int], ahocorasick.Automaton, dict[int, int]]:
    """Return the ranks, an automaton over tokens reachable by merging, and each one's longest prefix token.

    The Aho-Corasick automaton matches strings, so bytes are represented as Latin-1 characters.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    reachable = {
        token: rank
        for token, rank in ranks.items()
        if len(_apply_bpe_merges(token, ranks)) == 1
    }
    automaton = ahocorasick.Automaton()
    longest_prefix = {}
    for token, rank in reachable.items():
        automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        longest_prefix[rank] = next(
            (reachable[prefix] for prefix in prefixes if prefix in reachable), NO_TOKEN
        )
    automaton.make_automaton()
    return dict(ranks), automaton, longest_prefix


class BacktrackingEncoder(dict):
    """Per-task BPE encoder. Subclasses ``dict`` to cache the packed ids of each pre-tokenized piece."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        automaton: ahocorasick.Automaton,
        longest_prefix: Mapping[int, int],
        pattern: str,
    ):
        super().__init__()
        self.ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._automaton = automaton
        self._shorter = longest_prefix
        self._split = regex.compile(pattern)
        self._compatible: dict[int, bool] = {}
        if self._split.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._split.findall(text)))

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = array(
            "I", [self.ranks[data]] if data in self.ranks else self._backtrack(data)
        ).tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def _backtrack(self, data: bytes) -> list[int]:
        token_bytes = self._tokens
        longest_prefix = self._shorter
        pair_cache = self._compatible
        size = len(data)
        longest_match = [NO_TOKEN] * (size + 1)
        # Matches are ordered by end index, so the last match for each start index is the longest.
        for end_index, (token, span) in self._automaton.iter(data.decode("latin-1")):
            longest_match[end_index - span] = token
        token_ids = []
        is_dead_end = bytearray(size + 1)
        position = 0
        token = longest_match[0]
        while position < size:
            end = position + len(token_bytes[token])
            is_valid = not is_dead_end[end]
            if (
                is_valid
                and token_ids
                and (is_valid := pair_cache.get(token_ids[-1] << 32 | token)) is None
            ):
                is_valid = self._learn_pair(token_ids[-1], token)
            if is_valid:
                token_ids.append(token)
                position, token = end, longest_match[end]
            elif (token := longest_prefix[token]) == NO_TOKEN:
                is_dead_end[position] = True
                token = token_ids.pop()
                position -= len(token_bytes[token])
        return token_ids

    def _learn_pair(self, left: int, right: int) -> bool:
        if len(self._compatible) >= MEMO_ENTRIES:
            self._compatible.clear()
        pair = [self._tokens[left], self._tokens[right]]
        is_compatible = self._compatible[left << 32 | right] = (
            _apply_bpe_merges(pair[0] + pair[1], self.ranks) == pair
        )
        return is_compatible


def _apply_bpe_merges(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply standard BPE merges, lowest rank first and leftmost on ties. Only used on one or two tokens."""
    no_merge = float("inf")
    parts = [data[i : i + 1] for i in range(len(data))]
    pair_ranks = [ranks.get(data[i : i + 2], no_merge) for i in range(len(data) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != no_merge:
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        if i > 0:
            pair_ranks[i - 1] = ranks.get(parts[i - 1] + parts[i], no_merge)
        if i < len(pair_ranks):
            pair_ranks[i] = ranks.get(parts[i] + parts[i + 1], no_merge)
    return parts


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with nulls for unused ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _unpack_token_ids(packed_ids: list[bytes | None]) -> pa.Array:
    return pa.array(
        [None if ids is None else np.frombuffer(ids, "<i4") for ids in packed_ids],
        pa.list_(pa.int32()),
    )


def _decode_token_ids(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(decode_table))
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(ids).fill_null(0))]
    ).astype(np.int32)
    tokens = pa.ListArray.from_arrays(
        offsets,
        decode_table.take(pc.if_else(in_range, flat_ids, None)),
        mask=ids.is_null(),
    )
    return pc.binary_join(tokens, b"")
