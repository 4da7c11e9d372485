"""The market factor: the first principal component of all tickers' centred returns.

The ticker-by-day matrix stays distributed. Only aggregates whose size depends on the number of
days are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    explode,
    lit,
    size,
    zip_with,
)

from barwright.analytics.series import build_return_vectors
from barwright.operators.similarity import to_dense_matrix
from barwright.schemas import to_ddl, no_rows
from barwright.session import pickle_module_by_value
from barwright.sources.workspace import checkpoint_rows

pickle_module_by_value(__name__)

LOADINGS_SCHEMA = {"ticker": "string", "loading": "double", "explained_share": "double"}

# Limits the matrix cells aggregated per task and collected to the driver per iteration.
MAX_BASIS_CELLS = 2**20
MAX_BLOCK_CELLS = 2**22
MAX_ITERATIONS = 500
TOLERANCE = 1e-11


def factor_loadings(
    returns: DataFrame, max_basis_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Compute each ticker's market factor loading and explained variance ratio."""
    total = aggregate("values", lit(0.0), lambda acc, value: acc + value)
    vectors = checkpoint_rows(
        build_return_vectors(returns)
        .filter(array_min("values") < array_max("values"))
        .withColumn("means", array_repeat(total / size("values"), size("values")))
        .select(
            "id",
            "axes",
            zip_with("values", "means", lambda a, b: a - b).alias("values"),
        )
    )
    days = np.sort(
        [row[0] for row in vectors.select(explode("axes")).distinct().collect()]
    )
    if not len(days):
        return no_rows(returns.sparkSession, LOADINGS_SCHEMA)
    factor = _compute_leading_eigenvector(vectors, days, max_basis_cells)

    def project_onto_factor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_dense_blocks(batches, days):
            loadings = matrix @ factor
            explained_shares = loadings**2 / np.square(matrix).sum(axis=1)
            yield pa.record_batch(
                [batch["id"], loadings, explained_shares], list(LOADINGS_SCHEMA)
            )

    return vectors.mapInArrow(project_onto_factor, to_ddl(LOADINGS_SCHEMA))


def _compute_leading_eigenvector(
    vectors: DataFrame, days: np.ndarray, max_basis_cells: int
) -> np.ndarray:
    """Compute the leading eigenvector by subspace iteration.

    With the default limit, the basis is complete up to about 1,000 days, so one iteration is exact.
    """
    subspace_dim = min(len(days), max(2, max_basis_cells // len(days)))
    product = np.random.default_rng(0).standard_normal((len(days), subspace_dim))
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product, day_sums = _apply_covariance(vectors, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            product @ eigenvectors[:, -1] - eigenvalues[-1] * factor
        )
        if residual <= TOLERANCE * eigenvalues[-1]:
            return factor if day_sums @ factor >= 0 else -factor
    raise ArithmeticError(f"The factor did not settle within {MAX_ITERATIONS} passes")


def _apply_covariance(
    vectors: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X.T @ X @ basis`` and the column sums of ``X``, whose rows are ``vectors``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(days), basis.shape[1] + 1))
        for _, matrix in _iter_dense_blocks(batches, days):
            sums += np.column_stack([matrix.T @ (matrix @ basis), matrix.sum(axis=0)])
        yield pa.record_batch({"day_no": np.arange(len(days)), "sums": list(sums)})

    totals = (
        vectors.mapInArrow(compute_partial_sums, "day_no bigint, sums array<double>")
        .groupBy("day_no")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))))
    )
    sums = np.array([row[1] for row in sorted(totals.collect())])
    return sums[:, :-1], sums[:, -1]


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices with their dense matrices, sized to bound memory use on long histories."""
    rows_per_block = max(1, MAX_BLOCK_CELLS // len(days))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            block = batch.slice(start, rows_per_block)
            yield block, to_dense_matrix(block, days)
