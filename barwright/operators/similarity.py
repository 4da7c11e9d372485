"""Cosine similarity search over sparse vectors using locality-sensitive hashing (LSH).

Vectors are hashed into buckets by the signs of random projections (Charikar, 2002), with enough
bands to keep the false negative rate under a given limit. Signatures grow with the number of
vectors to keep the work well below quadratic. Within a bucket, exact similarities are computed by
matrix multiplication and only pairs that meet the threshold are emitted. A bucket too large for
one task is split into tiles, so nothing is capped or dropped however many vectors are similar.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from barwright.operators.joins import null_safe_join
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

TILE_ROWS = 2048
SIGNATURE_BITS = range(4, 41)

# Cost model estimates, used only to choose a plan: the cost of shuffling a vector, in comparisons,
# and the fraction of bits that match between unrelated return series, which share a market trend.
_COMPARISONS_PER_SHUFFLE = 500
_RANDOM_BIT_MATCH_PROBABILITY = 0.6


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters: ``bands`` signatures of ``bits`` bits each."""

    bits: int
    bands: int
    tile_rows: int = TILE_ROWS
    seed: int = 1

    @classmethod
    def cheapest(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "SearchPlan":
        """Return the cheapest plan whose miss rate at ``threshold`` is at most ``miss_rate``."""
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        tile_rows = min(TILE_ROWS, max(num_vectors // 3, 1))

        def build_plan(bits: int) -> SearchPlan:
            miss_prob = 1 - bit_match_prob**bits
            bands = (
                math.ceil(math.log(miss_rate) / math.log(miss_prob)) if miss_prob else 1
            )
            return cls(bits, bands, tile_rows)

        def estimate_cost(candidate: SearchPlan) -> float:
            bucket_size = num_vectors * _RANDOM_BIT_MATCH_PROBABILITY**candidate.bits
            replication = max(1.0, bucket_size / TILE_ROWS)
            return candidate.bands * (
                replication * _COMPARISONS_PER_SHUFFLE + bucket_size / 2
            )

        return min(map(build_plan, SIGNATURE_BITS), key=estimate_cost)


def find_similar_pairs(
    vectors: DataFrame, threshold: float, plan: SearchPlan
) -> DataFrame:
    """Return the distinct pairs found as ``(id_a, id_b, similarity)``, with the lower id first.

    ``vectors`` must have a string ``id`` and the arrays ``axes`` (int) and ``values``, and must
    not contain zero vectors.
    """

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        return _find_new_pairs(tile_pair.combine_chunks().to_batches()[0], threshold)

    bucket = ["band", "signature"]
    hashed = _with_signatures(vectors, plan).select(
        "*", posexplode("signatures").alias(*bucket)
    )
    tile_counts = (
        hashed.groupBy(bucket)
        .count()
        .filter(F.col("count") > 1)
        .select(*bucket, ceil(F.col("count") / plan.tile_rows).alias("tiles"))
    )
    return (
        null_safe_join(hashed, tile_counts, bucket)
        .withColumn("tile", pmod(xxhash64("id"), F.col("tiles")))
        .withColumn("partner", explode(sequence(lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .groupBy(*bucket, "low", "high")
        .applyInArrow(compare_tiles, "a string, b string, similarity double")
        .selectExpr("least(a, b) AS id_a", "greatest(a, b) AS id_b", "similarity")
    )


def to_dense_matrix(vectors: pa.RecordBatch, axes: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to rows of a dense matrix whose columns are the sorted ``axes``."""
    matrix = np.zeros((vectors.num_rows, len(axes)))
    rows = np.repeat(
        np.arange(vectors.num_rows), vectors["axes"].value_lengths().to_numpy()
    )
    columns = np.searchsorted(axes, vectors["axes"].flatten().to_numpy())
    matrix[rows, columns] = vectors["values"].flatten().to_numpy()
    return matrix


def find_tile_matches(
    batch: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarities of matches between tiles ``low`` and ``high``."""
    unit_vectors = to_dense_matrix(batch, np.unique(batch["axes"].flatten().to_numpy()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    tiles = batch["tile"].to_numpy()
    tile_pair = [batch[col][0].as_py() for col in ("low", "high")]
    low_rows, high_rows = (np.flatnonzero(tiles == tile) for tile in tile_pair)
    similarities = unit_vectors[low_rows] @ unit_vectors[high_rows].T
    is_match = similarities >= threshold
    if tile_pair[0] == tile_pair[1]:
        is_match = np.triu(is_match, 1)
    low_idx, high_idx = np.nonzero(is_match)
    return (
        low_rows[low_idx],
        high_rows[high_idx],
        np.minimum(similarities[is_match], 1.0),
    )


def _with_signatures(vectors: DataFrame, plan: SearchPlan) -> DataFrame:
    vectors = vectors.select("id", "axes", "values")

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                chunk = batch.slice(start, TILE_ROWS)
                yield chunk.append_column(
                    "signatures", pa.array(list(_compute_signatures(chunk, plan)))
                )

    return vectors.mapInArrow(
        add_signatures, f"{vectors.schema.toDDL()}, signatures array<bigint>"
    )


def _compute_signatures(vectors: pa.RecordBatch, plan: SearchPlan) -> np.ndarray:
    """Compute LSH signatures. Hyperplanes are seeded per axis, so all tasks use the same ones."""
    axes = np.unique(vectors["axes"].flatten().to_numpy())
    generators = (
        np.random.default_rng([plan.seed, axis % 2**32]) for axis in axes.tolist()
    )
    hyperplanes = np.array(
        [rng.standard_normal(plan.bands * plan.bits) for rng in generators]
    )
    signs = to_dense_matrix(vectors, axes) @ hyperplanes > 0
    return signs.reshape(-1, plan.bands, plan.bits) @ (1 << np.arange(plan.bits))


def _find_new_pairs(batch: pa.RecordBatch, threshold: float) -> pa.Table:
    """Return the matching pairs, excluding those that already collided in an earlier band."""
    left, right, similarities = find_tile_matches(batch, threshold)
    signatures = batch["signatures"].flatten().to_numpy().reshape(batch.num_rows, -1)
    for earlier_band in signatures.T[: batch["band"][0].as_py()]:
        is_new = earlier_band[left] != earlier_band[right]
        left = left[is_new]
        right = right[is_new]
        similarities = similarities[is_new]
    ids = batch["id"]
    return pa.table(
        {"a": ids.take(left), "b": ids.take(right), "similarity": similarities}
    )
