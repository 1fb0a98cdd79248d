"""Executor-side helpers for word shingle sets, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradeloom.llm.batches import slices_by_bytes

SLICE_BYTES = 1 << 20
# Shingles up to this document frequency are counted pairwise; more frequent ones use a matrix product.
MAX_RARE_DOC_FREQUENCY = 8
PRODUCT_COLUMNS = 2048
# Multiplicative hashing constant: the odd integer closest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words yields a single
    shingle; a null or blank text yields an empty set.
    """
    return [
        s
        for batch in slices_by_bytes(texts, SLICE_BYTES)
        for s in _shingle_sets(texts[batch], shingle_words)
    ]


def minhash_signatures(
    sets: Sequence[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return each set's MinHash signature over ``n_permutations`` seeded permutations, or zeros for an empty set."""
    sizes = np.array([len(hashes) for hashes in sets])
    signatures = np.zeros((len(sets), n_permutations), np.uint32)
    if sizes.any():
        hashes = np.concatenate(sets).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        multipliers = (
            np.random.default_rng(seed).integers(0, 1 << 32, n_permutations, np.uint32)
            | 1
        )
        signatures[sizes > 0] = np.stack(
            [np.minimum.reduceat(hashes * m, starts) for m in multipliers], axis=1
        )
    return signatures


def four_bit_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature entry to four bits and pack the results into 64-bit integers."""
    nibbles = (_mix_bits(signatures.astype(np.uint64)) >> np.uint64(60)).astype(
        np.uint8
    )
    return np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a strictly upper triangular matrix of the exact intersection sizes of all set pairs i < j."""
    n_sets = len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(
        np.arange(n_sets, dtype=np.int32), [len(hashes) for hashes in sets]
    )[order]
    shingles = shingles[order]
    shingle_ids = np.cumsum(
        np.diff(shingles, prepend=shingles[:1]) != 0, dtype=np.int32
    )
    doc_frequency = np.bincount(shingle_ids)[shingle_ids]
    overlaps = np.zeros((n_sets, n_sets), np.int32)

    is_rare = (doc_frequency > 1) & (doc_frequency <= MAX_RARE_DOC_FREQUENCY)
    rare_set_ids = set_ids[is_rare]
    rare_shingle_ids = shingle_ids[is_rare]
    for offset in range(1, min(n_sets, MAX_RARE_DOC_FREQUENCY)):
        is_match = rare_shingle_ids[offset:] == rare_shingle_ids[:-offset]
        np.add.at(
            overlaps,
            (rare_set_ids[:-offset][is_match], rare_set_ids[offset:][is_match]),
            np.int32(1),
        )

    is_frequent = doc_frequency > MAX_RARE_DOC_FREQUENCY
    if is_frequent.any():
        row_ids = set_ids[is_frequent]
        column_ids = np.cumsum(np.diff(shingle_ids[is_frequent], prepend=-1) != 0) - 1
        for block_start in range(0, column_ids[-1] + 1, PRODUCT_COLUMNS):
            block = slice(
                *np.searchsorted(
                    column_ids, [block_start, block_start + PRODUCT_COLUMNS]
                )
            )
            incidence = np.zeros(
                (n_sets, column_ids[block][-1] - block_start + 1), np.float32
            )
            incidence[row_ids[block], column_ids[block] - block_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlaps, 1)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded_words = (
        tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded_words.dictionary.to_numpy(False)),
        np.uint64,
    )

    # Zero-pad each text so shingles never cross text boundaries and short texts still yield one shingle.
    padded = np.zeros(len(text_ids) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(text_ids)) + text_ids * shingle_words] = vocab_hashes[
        encoded_words.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = _mix_bits(hashes + padded[offset : offset + len(hashes)])

    word_counts = np.bincount(text_ids, minlength=len(texts))
    starts = np.cumsum(word_counts + shingle_words) - word_counts - shingle_words
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )
