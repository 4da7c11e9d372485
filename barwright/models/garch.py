"""A zero-mean Gaussian GARCH(1,1) model per ticker (Bollerslev, 1986).

Spark collects each ticker's daily returns into an array, and tasks fit tickers in batches. For a
fixed beta the variance is linear in omega and alpha, which Fisher scoring estimates in a few steps.
Beta is found by grid search and then refined, because short series often have several local optima.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, size

from barwright.operators.history import collect_in_date_order
from barwright.schemas import to_ddl
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

FORECAST_SCHEMA = {
    "ticker": "string",
    "return_count": "bigint",
    "omega": "double",
    "alpha": "double",
    "beta": "double",
    "log_likelihood": "double",
    "next_volatility": "double",
}

MIN_FIT_RETURNS = 50
MIN_OMEGA = 1e-12
MAX_PERSISTENCE = 0.999

_BETA_GRID = (
    0,
    0.15,
    0.3,
    0.45,
    0.6,
    0.7,
    0.78,
    0.85,
    0.9,
    0.94,
    0.97,
    0.99,
    MAX_PERSISTENCE,
)
_REFINEMENT_STEP_SIZES = (0.2, 0.1, 0.05)
_SCORING_STEPS = 6
_TICKERS_PER_BATCH = 128


def fit_garch(returns: DataFrame) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility.

    A ticker needs at least ``MIN_FIT_RETURNS`` returns, more than half of them non-zero.
    """
    series = (
        returns.groupBy("ticker")
        .agg(
            collect_in_date_order("log_return")["log_return"].alias("returns"),
            count_if(col("log_return") != 0).alias("moves"),
        )
        .filter(
            (size("returns") >= MIN_FIT_RETURNS) & (2 * col("moves") > size("returns"))
        )
    )
    return series.mapInArrow(_fit_batches, to_ddl(FORECAST_SCHEMA))


class _Fit(NamedTuple):
    """Fitted parameters per ticker. ``loss`` is -2 * log-likelihood, excluding constants."""

    omega: np.ndarray
    alpha: np.ndarray
    beta: np.ndarray
    loss: np.ndarray

    def or_better(self, other: "_Fit") -> "_Fit":
        return _Fit(*np.where(other.loss < self.loss, other, self))


class _ReturnsPanel:
    """Squared returns as a matrix of days by tickers, each ticker scaled to a mean of 1."""

    def __init__(self, returns: pa.Array):
        self.counts = returns.value_lengths().to_numpy().astype(np.int64)
        self.observed = np.arange(self.counts.max() + 1)[:, None] < self.counts
        self.squares = np.zeros(self.observed.shape)
        self.squares.T[self.observed.T] = np.square(returns.flatten().to_numpy())
        self.scale = self.squares.sum(axis=0) / self.counts
        self.squares /= self.scale

    def variance_terms(
        self, beta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(x1, x2, x3)`` such that daily variance is ``omega * x1 + alpha * x2 + x3``."""
        decay = np.ones_like(self.squares)
        shocks = np.zeros_like(self.squares)
        for day in range(1, len(shocks)):
            decay[day] = beta * decay[day - 1]
            shocks[day] = self.squares[day - 1] + beta * shocks[day - 1]
        return (1 - decay) / (1 - beta), shocks, decay

    def best_at(self, beta: np.ndarray, omega: np.ndarray, alpha: np.ndarray) -> _Fit:
        """Optimise omega and alpha for a fixed beta, starting from the given values.

        The step size shrinks whenever a step fails to reduce the loss.
        """
        levels, shocks, decay = self.variance_terms(beta)
        min_omega = MIN_OMEGA / self.scale
        max_alpha = MAX_PERSISTENCE - beta

        def evaluate(omega: np.ndarray, alpha: np.ndarray) -> tuple[_Fit, np.ndarray]:
            variance = omega * levels + alpha * shocks + decay
            loss = _dot(np.log(variance) + self.squares / variance, self.observed)
            return _Fit(omega, alpha, beta, loss), variance

        fit, variance = evaluate(
            np.maximum(omega, min_omega), np.minimum(alpha, max_alpha)
        )
        step_size = np.ones_like(beta)
        target = self.squares - decay
        for _ in range(_SCORING_STEPS):
            weights = self.observed / np.square(variance)
            proposal = _bounded_regression(
                levels, shocks, target, weights, min_omega, max_alpha
            )
            trial, trial_variance = evaluate(
                *(step_size * np.array(proposal) + (1 - step_size) * np.array(fit[:2]))
            )
            improved = trial.loss < fit.loss
            fit, variance = fit.or_better(trial), np.where(
                improved, trial_variance, variance
            )
            step_size = np.where(improved, np.minimum(2 * step_size, 1), step_size / 3)
        return fit

    def best(self) -> _Fit:
        """Return each ticker's best fit from a grid search over beta with local refinement."""
        fit = None
        for value in _BETA_GRID:
            beta = np.full(len(self.counts), float(value))
            trial = self.best_at(beta, omega=0.7 * (1 - beta), alpha=0.3 * (1 - beta))
            fit = fit.or_better(trial) if fit else trial
        for step_size in _REFINEMENT_STEP_SIZES:
            for factor in (1 - step_size, 1 + step_size):
                beta = np.clip(1 - (1 - fit.beta) * factor, 0, MAX_PERSISTENCE)
                fit = fit.or_better(
                    self.best_at(beta, fit.omega * factor, fit.alpha * factor)
                )
        return fit


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TICKERS_PER_BATCH):
            yield _fit_tickers(batch.slice(start, _TICKERS_PER_BATCH))


def _fit_tickers(batch: pa.RecordBatch) -> pa.RecordBatch:
    panel = _ReturnsPanel(batch["returns"])
    omega, alpha, beta, loss = panel.best()
    forecast_index = panel.counts, np.arange(batch.num_rows)
    level, shock, decay = (term[forecast_index] for term in panel.variance_terms(beta))
    columns = [
        batch["ticker"],
        panel.counts,
        np.maximum(omega * panel.scale, MIN_OMEGA),
        np.maximum(np.minimum(alpha, np.nextafter(MAX_PERSISTENCE, 0) - beta), 0),
        beta,
        -(loss + panel.counts * np.log(2 * np.pi * panel.scale)) / 2,
        np.sqrt((omega * level + alpha * shock + decay) * panel.scale),
    ]
    return pa.record_batch(columns, list(FORECAST_SCHEMA))


def _bounded_regression(
    x_a: np.ndarray,
    x_b: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    min_a: np.ndarray,
    max_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``y = a * x_a + b * x_b`` per column by weighted least squares.

    The coefficients are constrained to ``a >= min_a`` and ``0 <= b <= max_b``.
    """
    weighted_x_a = weights * x_a
    weighted_x_b = weights * x_b
    aa, ab, ay = (_dot(weighted_x_a, other) for other in (x_a, x_b, y))
    bb, by = (_dot(weighted_x_b, other) for other in (x_b, y))
    determinant = np.maximum(aa * bb - ab * ab, 1e-12 * aa * bb)
    b = np.clip((aa * by - ab * ay) / determinant, 0, max_b)
    a = np.maximum((ay - ab * b) / aa, min_a)
    return a, np.clip((by - ab * a) / bb, 0, max_b)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)
