"""Minimum covariance determinant (MCD) estimation for many scopes at once, in Spark SQL.

From two deterministic initial estimates, the C-step of Rousseeuw and Van Driessen (1999) refits
each scope to its nearest points until the determinant converges. The better result is then
reweighted. Instead of sorting points, each step aggregates moments into narrow distance buckets
(shells). This uses every point, combines large scopes on the map side, and ranks only the shells.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log,
    rint,
    struct,
)

from barwright.operators.salting import SaltedJoiner
from barwright.sources.workspace import Workspace

# Coordinates are quantized to multiples of 1 / GRID_SCALE. This bounds the aggregation state of
# exact medians and avoids rounding error in sums, making them independent of row order.
GRID_SCALE = 1024
SHELLS_PER_LOG_UNIT = 32
REWEIGHTING_LEVEL = 0.975
LOG_DETERMINANT_TOLERANCE = 0.02
MAX_ITERATIONS = 20


def quantize_coordinates(*coordinates: Column) -> Column:
    """Round coordinates to the grid and return them as a point array for ``fit_mcd``."""
    return array(
        *(rint(coordinate * GRID_SCALE) / GRID_SCALE for coordinate in coordinates)
    )


def fit_mcd(
    points: DataFrame, resolutions: Sequence[float], support: float, min_points: int
) -> DataFrame:
    """Fit ``(scope, center, precision)`` for each scope with at least ``min_points`` points ``x``.

    The estimate uses the most concentrated ``support`` fraction of a scope's points. Each variance
    is regularized by adding its coordinate's squared resolution, which keeps the matrix invertible
    when most points coincide. ``precision`` is the inverse covariance matrix in row-major order.
    """
    dimensions = len(resolutions)
    workspace = Workspace(points.sparkSession, "mcd")
    estimates = workspace.store(_starts(points, resolutions, min_points), "step_0")
    joiner = SaltedJoiner(points, ["scope"], ["x"])
    preceding_count = "sum(n) OVER (PARTITION BY scope, start ORDER BY shell) - n"
    support_size = f"{support}D * sum(n) OVER (PARTITION BY scope, start)"
    shell_weight = expr(
        f"greatest(0D, least(1D, ({support_size} - ({preceding_count})) / n))"
    )
    for step in range(1, MAX_ITERATIONS + 1):
        shells = _aggregate_shells(
            _with_distances(joiner, estimates, dimensions), dimensions
        )
        refitted = _refit_estimates(
            shells.withColumn("share", shell_weight), resolutions, support
        )
        estimates = workspace.store(refitted, f"step_{step}")
        workspace.remove(f"step_{step - 1}")
        if (
            step > 1
            and estimates.filter(col("gain") > LOG_DETERMINANT_TOLERANCE).isEmpty()
        ):
            break

    best_fit = F.min(struct("log_determinant", "start", "center", "precision")).alias(
        "best"
    )
    best_estimates = estimates.groupBy("scope").agg(best_fit).select("scope", "best.*")
    best_estimates = workspace.store(best_estimates, "best")
    shells = _aggregate_shells(
        _with_distances(joiner, best_estimates, dimensions), dimensions
    )
    shells = shells.withColumn("share", (col("shell") < 0).cast("double"))
    reweighted = _refit_estimates(shells, resolutions, REWEIGHTING_LEVEL)
    return workspace.store(
        reweighted.select("scope", "center", "precision"), "estimates"
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(level: float, dof: int) -> float:
    """Find the chi-square quantile at ``level`` for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, dof) < level else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + term for term in range(400))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _starts(
    points: DataFrame, resolutions: Sequence[float], min_points: int
) -> DataFrame:
    """Compute two diagonal initial estimates, one from quartiles and one from moments."""
    axes = range(len(resolutions))

    def build_estimate_sql(name: str, center: str, scale: str) -> str:
        precision = (
            (
                f"1 / (pow({scale.format(i)}, 2) + {resolutions[i] ** 2}D)"
                if i == j
                else "0D"
            )
            for i, j in product(axes, axes)
        )
        centers = _array_sql(center.format(i) for i in axes)
        return f"struct('{name}' AS start, {centers} AS center, {_array_sql(precision)} AS precision)"

    quartiles = "percentile(x[{0}], array(0.25D, 0.5D, 0.75D))"
    initial_estimates = [
        build_estimate_sql(
            "quartiles",
            f"{quartiles}[1]",
            f"({quartiles}[2] - {quartiles}[0]) / 1.349D",
        ),
        build_estimate_sql(
            "moments",
            "avg(x[{0}])",
            "sqrt(abs(avg(x[{0}] * x[{0}]) - pow(avg(x[{0}]), 2)))",
        ),
    ]
    return (
        points.groupBy("scope")
        .agg(expr(_array_sql(initial_estimates)).alias("starts"), count("*").alias("n"))
        .filter(col("n") >= min_points)
        .selectExpr("scope", "inline(starts)", "0D AS log_determinant")
    )


def _with_distances(
    joiner: SaltedJoiner, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Join points to their estimates and add ``squared_distance``.

    Estimates are materialized tables, so Spark broadcasts them only if their files are small.
    """
    return joiner.join(estimates).withColumn(
        "squared_distance", squared_distance(dimensions)
    )


def _aggregate_shells(distances: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate point counts, sums and sums of products per distance shell.

    Shells within the reweighting cutoff have negative indices.
    """
    ratio = col("squared_distance") / chi_square_quantile(REWEIGHTING_LEVEL, dimensions)
    shell = floor(SHELLS_PER_LOG_UNIT * log(greatest(ratio, lit(1e-4)))).alias("shell")
    pairs = combinations_with_replacement(range(dimensions), 2)
    return distances.groupBy("scope", "start", "log_determinant", shell).agg(
        count("*").alias("n"),
        *(expr(f"sum(x[{i}]) AS sum_{i}") for i in range(dimensions)),
        *(expr(f"sum(x[{i}] * x[{j}]) AS sum_{i}_{j}") for i, j in pairs),
    )


def _refit_estimates(
    shells: DataFrame, resolutions: Sequence[float], level: float
) -> DataFrame:
    """Refit from shells weighted by ``share``, correcting for truncation at ``level``."""
    size = len(resolutions)
    consistency_factor = level / _chi_square_cdf(
        chi_square_quantile(level, size), size + 2
    )

    def mean_sql(*axes: int) -> str:
        return f"(sum(share * sum_{'_'.join(map(str, sorted(axes)))}) / sum(share * n))"

    covariance = (
        f"{consistency_factor}D * ({mean_sql(i, j)} - {mean_sql(i)} * {mean_sql(j)})"
        f" + {resolutions[i] ** 2 if i == j else 0}D"
        for i, j in product(range(size), range(size))
    )
    return (
        shells.groupBy("scope", "start", col("log_determinant").alias("previous"))
        .agg(
            expr(_array_sql(map(mean_sql, range(size)))).alias("center"),
            expr(_array_sql(covariance)).alias("covariance"),
        )
        .selectExpr(
            "scope",
            "start",
            "previous",
            "center",
            f"inline(array({_matrix_inverse_sql(size)}))",
        )
        .withColumn("gain", col("previous") - col("log_determinant"))
    )


def _matrix_inverse_sql(size: int) -> str:
    """Build SQL that inverts ``covariance`` by Gauss-Jordan elimination.

    The log determinant is accumulated from the pivots, whose product is the determinant.
    """
    pivot = f"m.precision[k * {size + 1}]"
    pivot_column_entry = f"m.precision[at - at % {size} + k]"
    pivot_row_entry = f"m.precision[k * {size} + at % {size}]"
    return f"""
        aggregate(
            sequence(0, {size - 1}),
            struct(covariance AS precision, 0D AS log_determinant),
            (m, k) -> struct(
                transform(m.precision, (entry, at) -> CASE
                    WHEN at = k * {size + 1} THEN 1 / entry
                    WHEN at DIV {size} = k THEN entry / {pivot}
                    WHEN at % {size} = k THEN -entry / {pivot}
                    ELSE entry - {pivot_column_entry} * {pivot_row_entry} / {pivot}
                END) AS precision,
                m.log_determinant + ln({pivot}) AS log_determinant))"""


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
