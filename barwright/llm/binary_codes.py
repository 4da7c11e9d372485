"""Learned binary quantization of vectors, and multi-index hashing to search codes within a task."""

from dataclasses import dataclass

import numpy as np

from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

ITQ_ITERATIONS = 20
CALIBRATION_QUERIES = 512


@dataclass(frozen=True)
class BinaryQuantizer:
    """Sign quantizer for centred, rotated unit vectors, with a calibrated Hamming search radius."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of booleans."""
        return (l2_normalize(vectors) - self.mean) @ self.rotation > 0


def fit_quantizer(
    sample: np.ndarray, bits: int, neighbours: int, recall: float
) -> BinaryQuantizer:
    """Fit a quantizer using PCA and iterative quantization (ITQ; Gong and Lazebnik, 2011).

    Codes longer than the vector dimension use multiple rotations. The radius is calibrated to reach
    ``recall`` on the sample's true nearest neighbours; in the full table they can only be closer.
    """
    vectors = l2_normalize(sample)
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1]
    rng = np.random.default_rng(0)
    rotations = []
    for bit_offset in range(0, bits, len(components)):
        top_components = components[:, : bits - bit_offset]
        rotations.append(
            top_components @ _fit_itq_rotation(centred @ top_components, rng)
        )
    rotation = np.hstack(rotations)
    distances = _compute_neighbour_distances(
        vectors, centred @ rotation > 0, neighbours
    )
    # Too few distances to estimate the upper quantile, so search this small table exhaustively.
    if len(distances) * (1 - recall) < 10:
        return BinaryQuantizer(mean, rotation, bits)
    return BinaryQuantizer(
        mean, rotation, int(np.quantile(distances, recall, method="higher"))
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class MultiIndexHashTables:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) with one table per code substring.

    Substrings are about log2(number of codes) bits long, so each bucket holds about one code. The
    tables are concatenated into one array, with the table index in the high bits of each key.
    """

    def __init__(self, bits: np.ndarray):
        self._codes = _pack_bits(bits)
        self._count = -(-bits.shape[1] // int(np.clip(np.log2(len(bits)), 4, 20)))
        self._width = -(-bits.shape[1] // self._count)
        keys = self._keys(bits).ravel()
        self._rows = np.argsort(keys, kind="stable") // self._count
        self._sizes = np.bincount(keys, minlength=self._count << self._width)
        self._starts = np.cumsum(self._sizes) - self._sizes
        popcounts = np.bitwise_count(np.arange(1 << self._width))
        self._flips = [
            np.flatnonzero(popcounts < limit) for limit in range(self._width + 2)
        ]

    def within(self, bits: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``bits``.

        A budget of ``radius + 1`` bits is split across the substrings. A matching code must have a
        substring that differs in fewer bits than its budget, so only those buckets are probed.
        """
        base_budget, remainder = divmod(radius + 1, self._count)
        probes = np.concatenate(
            [
                key
                ^ self._flips[min(base_budget + (table < remainder), self._width + 1)]
                for table, key in enumerate(self._keys(bits[None])[0])
            ]
        )
        sizes = self._sizes[probes]
        offsets = self._starts[probes] - (np.cumsum(sizes) - sizes)
        hits = self._rows[np.repeat(offsets, sizes) + np.arange(sizes.sum())]
        is_hit = np.zeros(len(self._codes), bool)
        is_hit[hits] = True
        candidates = np.flatnonzero(is_hit)
        diff_counts = np.bitwise_count(
            self._codes.take(candidates, 0) ^ _pack_bits(bits[None])
        )
        return candidates[diff_counts.sum(axis=1) <= radius]

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        """Build bucket keys, assigning bits round-robin so substring lengths differ by at most 1."""
        keys = np.tile(np.arange(self._count) << self._width, (len(bits), 1))
        for position in range(self._width):
            bit_slice = bits[:, position * self._count : (position + 1) * self._count]
            keys[:, : bit_slice.shape[1]] += bit_slice * (1 << position)
        return keys


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _fit_itq_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the rotation by alternating sign quantization and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((vectors.shape[1],) * 2)).Q
    for _ in range(ITQ_ITERATIONS):
        u, _, vt = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = u @ vt
    return rotation


def _compute_neighbour_distances(
    vectors: np.ndarray, bits: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return Hamming distances from the calibration queries to their true nearest neighbours."""
    similarities = vectors[:CALIBRATION_QUERIES] @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    nearest = np.argsort(-similarities, axis=1)[:, : min(neighbours, len(vectors) - 1)]
    return (bits[nearest] != bits[:CALIBRATION_QUERIES, None]).sum(axis=2).ravel()
