"""Tests that evaluate models on held-out data or against a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from barwright.analytics.series import MIN_RETURNS, daily_bars, log_returns
from barwright.defaults import TRAINING_CUTOFF
from barwright.models import queries
from barwright.models.bad_ticks import detect_outlier_bars
from barwright.models.clusters import cluster_tickers_by_risk
from barwright.models.garch import (
    MAX_PERSISTENCE,
    MIN_FIT_RETURNS,
    MIN_OMEGA,
    fit_garch,
)
from barwright.models.next_day import forecast_volume, score_direction
from barwright.registry import load_reference_sql
from barwright.schemas import PRICE_COLUMNS
from barwright.sources.tables import read_table
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import make_bar, day, raw_bars

KEY_COLUMNS = ["ticker", "trade_date"]


def held_out(reference_pdf, predictions_df):
    """Join rows on or after the training cutoff to predictions, asserting a one-to-one match."""
    holdout_pdf = reference_pdf[reference_pdf.trade_date >= TRAINING_CUTOFF]
    predictions_pdf = predictions_df.toPandas()
    joined_pdf = holdout_pdf.merge(
        predictions_pdf, on=KEY_COLUMNS, validate="one_to_one"
    )
    assert len(joined_pdf) == len(holdout_pdf) == len(predictions_pdf)
    return joined_pdf


def compute_auc(scores, is_positive):
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_direction_auc_is_comparable_to_momentum_baseline(spark, sample_market):
    returns_pdf = run_duckdb_query(
        sample_market, load_reference_sql("log_returns")
    ).sort_values(KEY_COLUMNS)
    returns_pdf["next_return"] = returns_pdf.groupby("ticker").log_return.shift(-1)
    holdout_pdf = held_out(
        returns_pdf, queries.next_day_direction(spark, sample_market)
    )
    assert holdout_pdf.up_probability.between(0, 1).all()
    assert holdout_pdf.went_up.isna().equals(holdout_pdf.next_return.isna())

    holdout_pdf = holdout_pdf.dropna(subset="next_return")
    is_positive = holdout_pdf.next_return > 0
    assert (holdout_pdf.went_up == is_positive).all()
    momentum_auc = compute_auc(holdout_pdf.log_return, is_positive)
    assert compute_auc(holdout_pdf.up_probability, is_positive) >= max(
        momentum_auc - 0.02, 0.5
    )


def test_volume_forecast_outperforms_five_bar_moving_average(spark, market):
    bars_pdf = (
        run_duckdb_query(market, load_reference_sql("daily_bars"))
        .query("volume_total > 0")
        .sort_values(KEY_COLUMNS)
    )
    log_volumes = np.log(bars_pdf.volume_total).groupby(bars_pdf.ticker)
    bars_pdf["target"] = log_volumes.shift(-1)
    bars_pdf["recent"] = log_volumes.transform(
        lambda log_volume: log_volume.rolling(5, min_periods=1).mean()
    )
    holdout_pdf = held_out(bars_pdf, queries.next_day_volume(spark, market))
    np.testing.assert_allclose(holdout_pdf.actual_log_volume, holdout_pdf.target)
    assert np.isfinite(holdout_pdf.predicted_log_volume).all()
    mse = (
        holdout_pdf[["predicted_log_volume", "recent"]]
        .sub(holdout_pdf.target, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_log_volume < mse.recent


@pytest.mark.parametrize(
    ("series", "model"), [(log_returns, score_direction), (daily_bars, forecast_volume)]
)
def test_forecasts_have_no_lookahead_bias(spark, odd_market, series, model):
    raw_df = read_table(spark, odd_market, "raw_bars")
    as_of_filter = col("trade_date") <= "2025-03-04"
    full_predictions = (
        model(series(raw_df), TRAINING_CUTOFF).where(as_of_filter).collect()
    )
    as_of_predictions = model(
        series(raw_df.where(as_of_filter)), TRAINING_CUTOFF
    ).collect()
    expected = {row[:2]: row[2] for row in as_of_predictions}
    assert as_of_predictions and {
        row[:2]: row[2] for row in full_predictions
    } == pytest.approx(expected)


def test_forecasts_are_neutral_without_training_data(spark):
    raw_df = raw_bars(spark, [make_bar("A", 1), make_bar("A", 2)])
    assert_same_rows(
        score_direction(log_returns(raw_df), day(1)), [("A", day(2), 0.5, None)]
    )
    assert_same_rows(
        forecast_volume(daily_bars(raw_df), day(2)),
        [("A", day(2), math.log(100), None)],
    )


def compute_reference_garch(returns, omega, alpha, beta):
    """Return the log-likelihood and one-step volatility forecast. Parameters may be arrays."""
    variance, log_likelihood = np.mean(returns**2), 0
    for log_return in returns:
        log_likelihood = (
            log_likelihood
            - (np.log(2 * np.pi * variance) + log_return**2 / variance) / 2
        )
        variance = omega + alpha * log_return**2 + beta * variance
    return log_likelihood, np.sqrt(variance)


def test_garch_likelihood_is_comparable_to_grid_search(spark, market):
    returns_pdf = run_duckdb_query(
        market, load_reference_sql("log_returns")
    ).sort_values(KEY_COLUMNS)
    returns_by_ticker = {
        ticker: returns.to_numpy()
        for ticker, returns in returns_pdf.groupby("ticker").log_return
        if len(returns) >= MIN_FIT_RETURNS and (returns != 0).mean() > 0.5
    }
    omega_scale, persistence, alpha_share = np.meshgrid(
        np.geomspace(1e-4, 2, 24),
        1 - np.geomspace(0.001, 1, 20),
        np.linspace(0, 1, 15) ** 2,
    )
    fits = queries.volatility_forecast(spark, market).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(returns_by_ticker)
    likelihood_gaps = []
    for ticker, count, omega, alpha, beta, *fit_metrics in fits:
        returns = returns_by_ticker[ticker]
        assert count == len(returns) and omega >= MIN_OMEGA
        assert min(alpha, beta) >= 0 and alpha + beta <= MAX_PERSISTENCE
        assert fit_metrics == pytest.approx(
            compute_reference_garch(returns, omega, alpha, beta)
        )
        param_grid = (
            omega_scale * np.mean(returns**2),
            persistence * alpha_share,
            persistence * (1 - alpha_share),
        )
        likelihood_gaps.append(
            compute_reference_garch(returns, *param_grid)[0].max() - fit_metrics[0]
        )
    assert np.mean(np.array(likelihood_gaps) < 0.5) >= 0.95


def test_clusters_are_compact_and_assign_points_to_nearest_centroid(spark, market):
    returns_pdf = run_duckdb_query(market, load_reference_sql("log_returns"))
    expected_pdf = returns_pdf.groupby("ticker").log_return.agg(
        ["mean", "std", "count"]
    )
    expected_pdf = expected_pdf[expected_pdf["count"] >= MIN_RETURNS].drop(
        columns="count"
    )
    actual_pdf = (
        queries.ticker_risk_clusters(spark, market)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    np.testing.assert_allclose(
        actual_pdf[["mean_return", "volatility"]], expected_pdf, atol=1e-12
    )

    points = ((expected_pdf - expected_pdf.mean()) / expected_pdf.std()).to_numpy()
    labels = actual_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert np.square(points - centroids[labels]).sum() <= np.square(points).sum() / 2


def test_cluster_count_does_not_exceed_distinct_risk_profiles(spark):
    amplitudes = {"A": 0, "B": 0, "C": 1}
    bars = [
        make_bar(ticker, n, 5.0 + n % 2 * amplitude)
        for ticker, amplitude in amplitudes.items()
        for n in range(30)
    ]
    clusters_df = cluster_tickers_by_risk(log_returns(raw_bars(spark, bars))).select(
        "ticker", "cluster_id"
    )
    assert_same_rows(clusters_df, [("A", 0), ("B", 0), ("C", 1)])


def test_flags_injected_errors_but_not_splits_or_volatile_tickers(spark):
    rng, bars = np.random.default_rng(1), {}
    for symbol, volatility in enumerate([0.01] * 15 + [0.08] * 5):
        for day_number, price in enumerate(
            50 * np.exp(rng.normal(0, volatility, 100).cumsum()), 1
        ):
            close = price / (4 if symbol == 0 and day_number > 50 else 1)
            spread = 1 + abs(rng.normal(0, volatility))
            bars[symbol, day_number] = make_bar(
                str(symbol), day_number, close, adj_close_price=price
            ) | {
                "high_price": close * spread,
                "low_price": close / spread,
                "volume": int(rng.lognormal(10, 0.4)),
            }
    # Synthetic vendor errors: misplaced decimal points that violate no static quality rule.
    injected_errors = {
        (1, 20, "close"): (PRICE_COLUMNS, 10),
        (16, 30, "close"): (PRICE_COLUMNS, 0.01),
        (2, 40, "high"): (["high_price"], 10),
        (3, 50, "low"): (["low_price"], 0.1),
        (4, 60, "adj_close"): (["adj_close_price"], 10),
        (5, 70, "volume"): (["volume"], 10**6),
        (6, 100, "close"): (PRICE_COLUMNS, 10),
    }
    for (symbol, day_number, _), (columns, factor) in injected_errors.items():
        bars[symbol, day_number] |= {
            column: bars[symbol, day_number][column] * factor for column in columns
        }

    outliers_df = detect_outlier_bars(raw_bars(spark, bars.values())).select(
        *KEY_COLUMNS, "field", "confirmed"
    )
    expected = [
        (str(symbol), day(n), field, n < 100) for symbol, n, field in injected_errors
    ]
    assert_same_rows(outliers_df, expected)


def test_detects_errors_lasting_up_to_three_days_in_heavy_tailed_returns(spark):
    rng = np.random.default_rng(2)
    bars = []
    injected_keys = set()
    for symbol in map(str, range(60)):
        closes = 50 * np.exp(
            (rng.standard_t(4, 120) * rng.uniform(0.005, 0.03)).cumsum()
        )
        closes[rng.integers(70, 110) :] /= 4
        # Inject errors well before the split: misplaced decimal points and a mispriced duplicate.
        start, duration = rng.integers(10, 50), 1 + int(symbol) % 3
        closes[start : start + duration] *= rng.choice([0.1, 10, 100])
        bars += [
            make_bar(symbol, day_number, close)
            for day_number, close in enumerate(closes, 1)
        ]
        bars.append(make_bar(symbol, 60, closes[59] * 10))
        injected_keys |= {
            (symbol, day(n)) for n in [*range(start + 1, start + duration + 1), 60]
        }
    detected_keys = set(
        detect_outlier_bars(raw_bars(spark, bars)).select(*KEY_COLUMNS).collect()
    )
    assert len(detected_keys & injected_keys) >= 0.98 * max(
        len(injected_keys), len(detected_keys)
    )


def test_sample_outlier_rate_is_below_one_percent(spark, sample_market):
    outlier_count = queries.bad_tick_detection(spark, sample_market).count()
    assert (
        0 < outlier_count < 0.01 * read_table(spark, sample_market, "raw_bars").count()
    )


def test_models_return_no_rows_for_empty_input(spark):
    raw_df = raw_bars(spark, [])
    for result_df in (
        detect_outlier_bars(raw_df),
        fit_garch(log_returns(raw_df)),
        cluster_tickers_by_risk(log_returns(raw_df)),
    ):
        assert result_df.collect() == []
