"""Exact cosine similarity threshold graph with pivot-based angular pruning.

Each vector is assigned to the Voronoi cell of its nearest pivot, and cells are split into tiles of
bounded size. A vector is replicated to another cell's tiles only if it is within the threshold
angle of both that cell's bounding cone and the hyperplane separating the two pivots. Each tile pair
is compared with one matrix product, and only a spanning forest of the matches is emitted.

Pruning produces no false negatives. If the vectors are not clustered, neither bound prunes
anything, and the cost remains quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, greatest, least, lit, xxhash64

from barwright.operators.components import find_min_reachable_nodes
from barwright.operators.similarity import TILE_ROWS, to_dense_matrix, find_tile_matches
from barwright.session import pickle_module_by_value
from barwright.sources.workspace import checkpoint_rows

pickle_module_by_value(__name__)

MIN_PIVOTS = 4
MAX_PIVOTS = 1024
ROUNDING_MARGIN = 1e-6


def build_similarity_forest(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return a compact form of the similarity graph as ``(id, connected_to, links)`` rows.

    The edges from ``id`` to ``connected_to`` preserve the graph's connected components, and an id's
    ``links`` sum to its degree. Near-duplicates thus produce rows per tile, not per matching pair.
    """

    def build_spanning_forest(tile_pair: pa.Table) -> pa.Table:
        batch = tile_pair.combine_chunks().to_batches()[0].sort_by("id")
        left, right, _ = find_tile_matches(batch, threshold)
        matched_nodes, degrees = np.unique(
            np.concatenate([left, right]), return_counts=True
        )
        roots = find_min_reachable_nodes(batch.num_rows, left, right)[matched_nodes]
        ids = batch["id"]
        return pa.table(
            {
                "id": ids.take(matched_nodes),
                "connected_to": ids.take(roots),
                "links": degrees,
            }
        )

    tile_pairs = assign_tile_pairs(vectors, threshold, tile_rows).groupBy("low", "high")
    return tile_pairs.applyInArrow(
        build_spanning_forest, "id string, connected_to string, links bigint"
    )


def assign_tile_pairs(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign each vector a ``tile`` and replicate it to every tile pair that may hold a match."""
    if threshold < 0:
        raise ValueError(f"The bounds need a threshold of at least 0: {threshold}")
    num_pivots = min(
        max(math.ceil(vectors.count() / tile_rows), MIN_PIVOTS), MAX_PIVOTS
    )
    vectors = vectors.select("id", "axes", "values")
    pivots = _Pivots.of(vectors.orderBy(xxhash64("id")).limit(num_pivots).toArrow())
    assigned_df = vectors.mapInArrow(
        pivots.place, f"{vectors.schema.toDDL()}, cell long, angle double"
    )
    assigned_df = checkpoint_rows(
        assigned_df.withColumn("salt", xxhash64("id", lit("tile")))
    )

    tile_counts = np.zeros(len(pivots.units), int)
    radii = np.zeros(len(pivots.units))
    for cell, size, radius in (
        assigned_df.groupBy("cell").agg(count("*"), F.max("angle")).collect()
    ):
        tile_counts[cell], radii[cell] = math.ceil(size / tile_rows), radius
    tile_offsets = np.cumsum(tile_counts) - tile_counts
    max_angle = math.acos(threshold) + ROUNDING_MARGIN

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            cell = batch["cell"].to_numpy()
            tile = tile_offsets[cell] + batch["salt"].to_numpy() % tile_counts[cell]
            candidate_mask = pivots.within_reach(batch, cell, radii, max_angle)
            candidate_tiles = pa.array(
                [np.flatnonzero(np.repeat(row, tile_counts)) for row in candidate_mask]
            )
            yield batch.append_column("tile", pa.array(tile)).append_column(
                "partners", candidate_tiles
            )

    return (
        assigned_df.mapInArrow(
            route_to_tiles,
            f"{assigned_df.schema.toDDL()}, tile long, partners array<long>",
        )
        .select(*vectors.columns, "tile", explode("partners").alias("partner"))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )


@dataclass(frozen=True)
class _Pivots:
    """Up to ``MAX_PIVOTS`` unit vectors, as a matrix whose columns are their sorted ``axes``."""

    axes: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table) -> "_Pivots":
        if not sample.num_rows:
            return cls(np.empty(0, int), np.empty((0, 0)))
        batch = sample.combine_chunks().to_batches()[0]
        axes = np.unique(batch["axes"].flatten().to_numpy())
        matrix = to_dense_matrix(batch, axes)
        return cls(axes, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's nearest pivot as ``cell`` and its ``angle`` to that pivot."""
        for batch in _slice_batches(batches):
            cosines = self._cosines(batch)
            batch = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
            yield batch.append_column("angle", pa.array(np.arccos(cosines.max(axis=1))))

    def within_reach(
        self,
        vectors: pa.RecordBatch,
        assigned_cells: np.ndarray,
        radii: np.ndarray,
        max_angle: float,
    ) -> np.ndarray:
        """Return a vector-by-cell mask of cells that may have a member within ``max_angle``."""
        cosines = self._cosines(vectors)
        cosine_gaps = (
            cosines[np.arange(len(assigned_cells)), assigned_cells][:, None] - cosines
        )
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * self.units[assigned_cells] @ self.units.T, 0)
        )
        near_hyperplane = (
            cosine_gaps <= math.sin(max_angle) * pivot_distances + ROUNDING_MARGIN
        )
        return near_hyperplane & (np.arccos(cosines) <= radii + max_angle)

    def _cosines(self, vectors: pa.RecordBatch) -> np.ndarray:
        axes = np.union1d(self.axes, vectors["axes"].flatten().to_numpy())
        matrix = to_dense_matrix(vectors, axes)
        dot_products = matrix[:, np.searchsorted(axes, self.axes)] @ self.units.T
        return np.clip(
            dot_products / np.linalg.norm(matrix, axis=1, keepdims=True), -1, 1
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            yield batch.slice(start, TILE_ROWS)
