"""Geometry for embedding deduplication: random-hyperplane LSH and balls of similar vectors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_BALL = -1
MAX_BALLS = 64

_MIN_BITS, _MAX_BITS = 4, 31
_MIN_BALL_SAMPLES = 8
_SKETCH_BITS = 256


@dataclass(frozen=True)
class HyperplaneHasher:
    """Random-hyperplane LSH. A vector's code in each hash table has one sign bit per hyperplane.

    The sign bits of additional hyperplanes form its sketch. Pairs whose sketches have a Hamming
    distance above ``max_differing`` are pruned without fetching the full vectors.
    """

    n_bits: int
    n_tables: int
    max_differing: int
    seed: int

    @classmethod
    def for_buckets(cls, n_buckets: float, threshold: float, recall: float, seed: int):
        """Choose LSH parameters for the target bucket count and recall.

        A pair at the threshold collides and passes the sketch filter with probability ``recall``.
        """
        n_bits = min(math.ceil(math.log2(max(n_buckets, 2**_MIN_BITS))), _MAX_BITS)
        flip_prob = math.acos(threshold) / math.pi
        miss_rate = 1 - recall
        n_tables = math.ceil(
            math.log(0.99 * miss_rate) / math.log1p(-((1 - flip_prob) ** n_bits))
        )
        distance_probs = (
            math.comb(_SKETCH_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS, 0, -1)
        )
        return cls(
            n_bits,
            n_tables,
            sum(tail > 0.01 * miss_rate for tail in accumulate(distance_probs)),
            seed,
        )

    def hash(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's hash code per table and its bit-packed sketch."""
        shape = (vectors.shape[1], _SKETCH_BITS + self.n_tables * self.n_bits)
        sign_bits = (
            vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        table_bits = sign_bits[:, _SKETCH_BITS:].reshape(
            len(vectors), self.n_tables, self.n_bits
        )
        codes = table_bits @ (1 << np.arange(self.n_bits, dtype=np.int32))
        return codes, np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1)

    def seem_close(
        self, sketches: np.ndarray, other_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a pairwise mask of sketches within Hamming distance ``max_differing``."""
        left, right = (
            np.unpackbits(s, axis=1) * np.float32(2) - 1
            for s in (sketches, other_sketches)
        )
        return left @ right.T >= _SKETCH_BITS - 2 * self.max_differing


@dataclass(frozen=True)
class Balls:
    """Dense cluster centres. Vectors within half the threshold angle of a centre are all linked."""

    centres: tuple[np.ndarray, ...]
    min_cosine: float

    @classmethod
    def around_crowds(cls, sample: pa.Array, threshold: float) -> "Balls":
        """Fit up to ``MAX_BALLS`` balls to the densest clusters in a sample of the vectors."""
        min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
        centres = []
        for _, vectors in unit_vectors(sample):
            adjacency = vectors @ vectors.T >= threshold
            while len(centres) < MAX_BALLS:
                cluster = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
                if len(cluster) < _MIN_BALL_SAMPLES:
                    break
                cluster_sum = vectors[cluster].sum(axis=0)
                centres.append(cluster_sum / np.linalg.norm(cluster_sum))
                adjacency[:, cluster] = False
        return cls(tuple(centres), min_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the first ball containing each unit vector, or ``NO_BALL``."""
        ball_ids = np.full(len(vectors), NO_BALL, np.int32)
        for ball_id, centre in reversed(list(enumerate(self.centres))):
            if len(centre) == vectors.shape[1]:
                ball_ids[vectors @ centre >= self.min_cosine] = ball_id
        return ball_ids


def unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and L2-normalised vectors per dimension. Expects finite, non-zero input."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        vectors = (
            embeddings.filter(mask)
            .flatten()
            .to_numpy()
            .reshape(-1, dimension)
            .astype(float)
        )
        # Scaling by a power of two is exact, and keeps the squares within the range of a double.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield mask, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
