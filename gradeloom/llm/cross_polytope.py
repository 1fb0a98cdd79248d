"""Cross-polytope locality-sensitive hashing (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015): randomly rotate each vector, then hash it to the nearest signed axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

ROTATION_ROUNDS = 3
CALIBRATION_PAIRS = 4000
# Pad shorter vectors to this width: sign flips approximate a random rotation poorly in low dimensions.
MIN_WIDTH = 32


def padded_width(length: int) -> int:
    return max(MIN_WIDTH, 1 << (length - 1).bit_length())


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in width * log(width) additions."""
    width, num_vectors = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, num_vectors) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multiprobe LSH with ``tables`` independent hashes of ``bits`` bits, each probing ``probes`` buckets."""

    width: int
    bits: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        num_buckets: float,
        probes: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> CrossPolytopeHash:
        """Build a hash with about ``num_buckets`` buckets that achieves ``recall`` at similarity ``cosine``.

        After a random rotation only the angle between two vectors matters, so the per-table collision
        probability is estimated from synthetic pairs and no input data is needed.
        """
        bits = max(width.bit_length(), math.ceil(math.log2(num_buckets)))
        base_hash = cls(width, bits, probes, 1, seed)
        anchors, ortho = np.random.default_rng(seed).standard_normal(
            (2, CALIBRATION_PAIRS, width)
        )
        anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
        ortho -= anchors * np.sum(anchors * ortho, axis=1, keepdims=True)
        ortho /= np.linalg.norm(ortho, axis=1, keepdims=True)
        buckets_a, buckets_b = (
            base_hash.buckets(v)[:, 0]
            for v in (anchors, cosine * anchors + math.sqrt(1 - cosine**2) * ortho)
        )
        num_collisions = np.any(
            (buckets_a == buckets_b[:, :1]) | (buckets_b == buckets_a[:, :1]), axis=1
        ).sum()
        miss_rate = 1 - max(num_collisions, 1) / (CALIBRATION_PAIRS + 1)
        return replace(
            base_hash, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. Probe 0 is the vector's primary bucket."""
        columns = np.zeros((self.width, len(vectors)))
        columns[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe_sequence(columns, table) for table in range(self.tables)],
            axis=1,
        )

    def _probe_sequence(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets to probe, lowest cost first. An axis's cost is its squared gap to the nearest axis."""
        num_vectors = columns.shape[1]
        bits_per_polytope = self.width.bit_length()
        codes = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        for bit_offset in range(0, self.bits, bits_per_polytope):
            bits = min(bits_per_polytope, self.bits - bit_offset)
            rotated = self._rotated(columns, table, bit_offset)[: 1 << (bits - 1)].T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (top_coords < 0)
            gaps = np.abs(top_coords[:, :1]) - np.abs(top_coords)
            codes = (codes[:, :, None] << bits | vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            top_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, top_probes, axis=1)
            costs = np.take_along_axis(costs, top_probes, axis=1)
        return codes

    def _rotated(self, columns: np.ndarray, table: int, polytope: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, polytope])
        for signs in rng.choice([-1.0, 1.0], (ROTATION_ROUNDS, self.width, 1)):
            columns = hadamard(columns * signs)
        return columns
