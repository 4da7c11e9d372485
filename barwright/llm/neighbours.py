"""Approximate nearest neighbours by cosine similarity, using multi-index hashing of binary codes.

Vectors are hash-partitioned by id into shards of bounded size, which also avoids skew from
duplicate vectors. Queries are split into blocks of bounded size, and each (shard, block) pair is a
tile. A task retrieves all candidates within the Hamming radius, reranks them using the original
vectors, and emits only the top results for each query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from barwright.llm.binary_codes import (
    BinaryQuantizer,
    MultiIndexHashTables,
    fit_quantizer,
)
from barwright.llm.documents import hash_sample
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate number of values per shard or query block (32 MB in double precision).
TILE_VALUES = 1 << 22
MIN_SHARDS = 8
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"

Retriever = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class VectorIndex:
    """A nearest-neighbour index over ``size`` valid vectors. ``coder`` is None if it is empty."""

    vectors: DataFrame
    size: int
    dimensions: int
    coder: BinaryQuantizer | None
    neighbours: int
    tile_rows: int

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's approximate neighbours.

        Queries use the same schema and validity rules as the indexed table. The score is cosine
        similarity in double precision, with ties broken by the smaller id. A query never matches
        its own id, and gets fewer neighbours than requested only if no more exist. Duplicate ids
        count once, with their best score. The result is empty if there are no queries or vectors.
        """
        return self._nearest(
            queries, partial(_retrieve_within_radius, self.coder, self.neighbours + 1)
        )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Run an exact, brute-force version of ``search``."""
        return self._nearest(queries, _retrieve_all)

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of true neighbours found by ``search``, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.search_exactly(queries).select(*join_keys)
        joined = ground_truth.join(self.search(queries), join_keys, "left")
        n_found, n_expected = joined.agg(count("rank"), count("*")).first()
        return n_found / n_expected if n_expected else 1.0

    def _nearest(self, queries: DataFrame, retrieve: Retriever) -> DataFrame:
        queries = _filter_valid_embeddings(queries).filter(
            F.size("embedding") == self.dimensions
        )
        n_shards = max(MIN_SHARDS, -(-self.size // self.tile_rows))
        n_blocks = max(1, -(-queries.count() // self.tile_rows))
        index_tiles = _replicate_across_tiles(
            self.vectors, "shard", n_shards, "block", n_blocks
        ).groupBy("shard", "block")
        query_tiles = _replicate_across_tiles(
            queries, "block", n_blocks, "shard", n_shards
        ).groupBy("shard", "block")
        neighbours = self.neighbours

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _rerank_candidates(shard, block, retrieve, neighbours)

        candidates = index_tiles.cogroup(query_tiles).applyInArrow(
            search_tile, NEIGHBOURS_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            col("rank") <= neighbours
        )


def build_index(
    embeddings: DataFrame,
    neighbours: int = 5,
    recall: float = 0.98,
    bits: int = 128,
    max_sample: int = 4096,
    tile_values: int = TILE_VALUES,
) -> VectorIndex:
    """Index ``(vec_id, embedding)`` rows, fitting the quantizer on at most ``max_sample`` of them.

    A row is excluded if its id is null, or if its vector is null, all zeros, contains a null or
    non-finite value, or does not have the most common dimensionality. Other columns are ignored.
    """
    if neighbours < 1 or bits < 64 or bits % 64:
        raise ValueError(
            "Ask for at least one neighbour, with codes of a multiple of 64 bits"
        )
    vectors = _filter_valid_embeddings(embeddings)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    dimensions, size = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dimensions)
    quantizer = None
    if size:
        sample = _to_scaled_matrix(
            hash_sample(vectors, max_sample, size, "vec_id").toArrow()
        )
        _, unique_indices = np.unique(sample, axis=0, return_index=True)
        quantizer = fit_quantizer(
            sample[np.sort(unique_indices)], bits, neighbours, recall
        )
    tile_rows = max(1, tile_values // max(dimensions, bits))
    return VectorIndex(vectors, size, dimensions, quantizer, neighbours, tile_rows)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _replicate_across_tiles(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row to one ``bucket_col`` value and replicate it for each ``replica_col`` value."""
    return df.select(
        pmod(F.hash("vec_id"), lit(n_buckets)).alias(bucket_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        col("vec_id").alias("vec_id"),
        col("embedding").alias("embedding"),
    )


def _retrieve_within_radius(
    coder: BinaryQuantizer, enough: int, vectors: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices within each query's Hamming radius, widening it if too few match."""
    tables = MultiIndexHashTables(coder.bits(vectors))
    for query_code in coder.bits(queries):
        radius = coder.radius
        while len(candidates := tables.within(query_code, radius)) < min(
            enough, len(vectors)
        ):
            radius += len(query_code) // 16
        yield candidates


def _retrieve_all(vectors: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
    return repeat(np.arange(len(vectors)), len(queries))


def _rerank_candidates(
    shard: pa.Table, block: pa.Table, retrieve: Retriever, neighbours: int
) -> pa.Table:
    """Return each query's top candidates by exact cosine similarity.

    Dot products are summed row by row instead of using matrix multiplication, so identical vectors
    get identical scores.
    """
    best_scores: dict[tuple[int, int], float] = {}
    if shard.num_rows and block.num_rows:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(shard)
        queries = _to_scaled_matrix(block)
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        top_k = neighbours + len(ids) - len(np.unique(ids))
        retrieved = zip(
            block["vec_id"].to_pylist(),
            queries,
            retrieve(vectors, queries),
            strict=True,
        )
        for query_id, query, candidates in retrieved:
            candidates = candidates[ids[candidates] != query_id]
            dot_products = (vectors.take(candidates, 0) * query).sum(axis=1)
            scores = dot_products / (
                norms[candidates] * np.sqrt(np.square(query).sum())
            )
            for i in np.lexsort((ids[candidates], -scores))[:top_k]:
                pair = query_id, int(ids[candidates[i]])
                best_scores[pair] = max(scores[i], best_scores.get(pair, -np.inf))
    pairs = np.array(list(best_scores), np.int64).reshape(-1, 2)
    scores = np.fromiter(best_scores.values(), float)
    return pa.table({"query_id": pairs[:, 0], "vec_id": pairs[:, 1], "score": scores})


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Convert embeddings to doubles, scaling each by a power of two so squares cannot overflow."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(float).reshape(table.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
