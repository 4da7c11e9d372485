"""Test indicators and market summaries on price histories short enough to verify by hand."""

import math
from datetime import date

from barwright.analytics import queries
from barwright.models.queries import ticker_autoregression
from tests.compare import assert_same_rows
from tests.rows import make_bar, day

LN2 = math.log(2)


def make_price_history(symbol, closes, first_day=1):
    return [
        make_bar(symbol, day_num, float(close))
        for day_num, close in enumerate(closes, first_day)
    ]


def test_period_bars_handle_cross_year_week_and_ignore_nan_extremes(run_on):
    bars = [
        make_bar("A", 2, 4.0, trade_date=date(2024, 12, 31), open_price=None),
        make_bar("A", 5, 6.0, high_price=math.nan, volume=None),
        make_bar("A", 6, 9.0),
        make_bar("A", 7, -1.0),
    ]
    result_df = run_on(queries.period_bars, raw_bars=bars).filter(
        "period_kind IN ('week', 'year')"
    )
    expected = [
        ("A", "week", date(2024, 12, 30), None, 4.0, 4.0, 6.0, 100, 2, None),
        ("A", "week", day(6), 9.0, 9.0, 9.0, 9.0, 100, 1, 3.0),
        ("A", "year", date(2024, 1, 1), None, 4.0, 4.0, 4.0, 100, 1, None),
        ("A", "year", day(1), 6.0, 9.0, 6.0, 9.0, 100, 2, 5.0),
    ]
    assert_same_rows(result_df, expected)


def test_close_panel_forward_fills_only_within_ticker_date_range(run_on):
    bars = [
        make_bar("A", 2, 2.0),
        make_bar("A", 9, 3.0),
        *(make_bar("B", n) for n in (1, 3, 6, 10)),
    ]
    expected = [
        ("A", day(2), day(2), 2.0, 0, 100),
        ("A", day(3), day(2), 2.0, 1, 0),
        ("A", day(6), day(2), 2.0, 2, 0),
        ("A", day(9), day(9), 3.0, 0, 100),
    ]
    result_df = run_on(queries.filled_close_panel, raw_bars=bars)
    assert_same_rows(result_df.filter("ticker = 'A'"), expected)


def test_adjustment_events_classify_splits_and_dividends_and_ignore_rounding(run_on):
    factors = enumerate([0.4, 0.8, 1.0, 0.998, 0.499], 1)
    bars = [
        make_bar("A", day_num, 1.0, adj_close_price=factor)
        for day_num, factor in factors
    ]
    expected = [
        (day(2), 0.5, "split"),
        (day(3), 0.8, "dividend"),
        (day(5), 2.0, "reverse"),
    ]
    result_df = run_on(queries.adjustment_events, raw_bars=bars)
    assert_same_rows(result_df.select("trade_date", "step", "event_kind"), expected)


def test_adjusted_bars_are_continuous_across_split(run_on):
    bars = [
        make_bar("A", 1, 20.0, adj_close_price=10.0, high_price=22.0),
        make_bar("A", 2, 10.0, volume=200),
    ]
    expected = [
        ("A", day(1), 0.5, 10.0, 11.0, 10.0, 10.0, 200.0, 10.0, None),
        ("A", day(2), 1.0, 10.0, 10.0, 10.0, 10.0, 200.0, 10.0, 0.0),
    ]
    assert_same_rows(run_on(queries.adjusted_daily_bars, raw_bars=bars), expected)


def test_no_crossover_is_reported_for_first_full_window(run_on):
    bars = make_price_history("A", [10] * 19 + [11, 1, 30]) + make_price_history(
        "FLAT", [0.1] * 30
    )
    expected = [(day(21), "down", 8.4, 9.6), (day(22), "up", 12.4, 10.6)]
    result_df = run_on(queries.moving_average_crossovers, raw_bars=bars)
    assert_same_rows(
        result_df.select("trade_date", "direction", "close_ma_5", "close_ma_20"),
        expected,
    )


def test_ma_signals_start_at_fifth_bar_and_require_later_close(run_on):
    bars = make_price_history("A", [1, 3, 1, 1, 2, 4, 1, 1])
    result_df = run_on(queries.ma_signal_forward_returns, raw_bars=bars)
    expected = [
        ("A", "above", 1, 2, 1, 1.125, 0.25, 2.0),
        ("A", "below", 1, 1, 0, 1.0, 1.0, 1.0),
    ]
    assert_same_rows(result_df, expected)


def test_unchanged_close_ends_streak(run_on):
    result_df = run_on(
        queries.price_streaks,
        raw_bars=make_price_history("A", [1, 2, 3, 4, 4, 5, 6, 5, 4, 3]),
    )
    columns = [
        "direction",
        "start_date",
        "end_date",
        "bars",
        "from_close",
        "to_close",
        "ongoing",
    ]
    expected = [
        ("up", day(2), day(4), 3, 1.0, 4.0, False),
        ("down", day(8), day(10), 3, 6.0, 3.0, True),
    ]
    assert_same_rows(result_df.select(columns), expected)


def test_volume_spike_must_exceed_three_times_prior_20_bar_median(run_on):
    volumes = [100] * 10 + [200] * 9 + [9000]
    bars = [
        make_bar(symbol, day_num, volume=volume)
        for symbol, last_volume in (("AT", 450), ("ABOVE", 453))
        for day_num, volume in enumerate([*volumes, last_volume], 1)
    ]
    result_df = run_on(queries.volume_spikes, raw_bars=bars)
    expected = [("ABOVE", 150.0, 3.02)]
    assert_same_rows(
        result_df.select("ticker", "median_volume", "volume_ratio"), expected
    )


def test_52_week_high_expires_after_364_days_and_tie_is_not_new_high(run_on):
    bars = [
        make_bar("A", 1, 9.0),
        make_bar("A", 364, 5.0),
        make_bar("A", 365, 6.0),
        make_bar("A", 366, 6.0),
    ]
    columns = ["trade_date", "high_52w", "low_52w", "high_date", "new_high", "new_low"]
    expected = [
        (day(1), 9.0, 9.0, day(1), False, False),
        (day(364), 9.0, 5.0, day(1), False, True),
        (day(365), 6.0, 5.0, day(365), True, False),
        (day(366), 6.0, 5.0, day(366), False, False),
    ]
    result_df = run_on(queries.trailing_year_extremes, raw_bars=bars)
    assert_same_rows(result_df.select(columns), expected)


def test_top_movers_break_ties_by_code_point_and_keep_top_ten(run_on):
    bars = [
        row for symbol in "aABCDEFGHIJ" for row in make_price_history(symbol, [4, 6])
    ]
    bars += make_price_history("DOWN", [4, 3]) + make_price_history("FLAT", [4, 4])
    expected = [
        ("gainer", rank, symbol, 50.0) for rank, symbol in enumerate("ABCDEFGHIJ", 1)
    ]
    result_df = run_on(queries.daily_top_movers, raw_bars=bars)
    movers_df = result_df.select("side", "place", "ticker", "change_pct")
    assert_same_rows(movers_df, [*expected, ("loser", 1, "DOWN", -25.0)])


def test_market_breadth_accumulates_net_advances_excluding_first_bars(run_on):
    bars = (
        make_price_history("A", [1, 2, 3])
        + make_price_history("B", [5, 5, 4])
        + make_price_history("NEW", [7], 3)
    )
    expected = [
        (day(1), 2, 0, 0, 0, 0, 200, 0),
        (day(2), 2, 1, 0, 1, 1, 200, 1),
        (day(3), 3, 1, 1, 0, 1, 300, 1),
    ]
    assert_same_rows(run_on(queries.market_breadth, raw_bars=bars), expected)


def test_liquidity_ignores_indices_and_breaks_ties_by_ticker(run_on):
    bars = [
        make_bar("C", 1, 1.0, volume=300),
        make_bar("C", 2, 3.0),
        make_bar("B", 1, 2.0),
        make_bar("A", 1, 2.0),
    ]
    bars += [make_bar("^IX", 1, 99.0), make_bar("IDLE", 1, volume=0)]
    columns = ["place", "ticker", "traded_value", "weighted_price", "cumulative_share"]
    expected = [
        (1, "C", 600.0, 1.5, 0.6),
        (2, "A", 200.0, 2.0, 0.8),
        (3, "B", 200.0, 2.0, 1.0),
    ]
    assert_same_rows(
        run_on(queries.liquidity_ranking, raw_bars=bars).select(columns), expected
    )


def test_equal_weight_index_compounds_mean_log_returns(run_on):
    bars = (
        make_price_history("A", [1, 4, 2])
        + make_price_history("B", [3, 3])
        + make_price_history("^IX", [1, 9, 1])
    )
    expected = [
        (day(2), 2, LN2, LN2 * math.sqrt(2), 200.0),
        (day(3), 1, -LN2, None, 100.0),
    ]
    assert_same_rows(run_on(queries.equal_weight_index, raw_bars=bars), expected)


def test_rolling_volatility_requires_twenty_returns(run_on):
    bars = make_price_history("A", [1, 2] * 10 + [1]) + make_price_history(
        "FLAT", [3] * 21
    )
    result_df = run_on(queries.rolling_volatility, raw_bars=bars).dropna()
    expected = [
        ("A", day(21), -LN2, LN2 * math.sqrt(20 / 19 * 252)),
        ("FLAT", day(21), 0.0, 0.0),
    ]
    assert_same_rows(result_df, expected)


def test_max_drawdown_breaks_ties_by_earliest_date(run_on):
    bars = (
        make_price_history("A", [8, 8, 4, 8, 4])
        + make_price_history("SUNK", [4, 3])
        + make_price_history("UP", [1, 2])
    )
    columns = ["ticker", "max_drawdown", "peak_date", "trough_date", "recovery_date"]
    expected = [
        ("A", 0.5, day(1), day(3), day(4)),
        ("SUNK", 0.25, day(1), day(2), None),
        ("UP", 0.0, None, None, None),
    ]
    assert_same_rows(
        run_on(queries.max_drawdown, raw_bars=bars).select(columns), expected
    )


def test_beta_and_correlation_for_inverse_and_constant_series(run_on):
    index_closes = [1, 2] * 10 + [1]
    bars = make_price_history("^ZQX", index_closes) + make_price_history(
        "INVERSE", [price**-2 for price in index_closes]
    )
    bars += make_price_history("FLAT", [5] * 21) + make_price_history(
        "SHORT", index_closes[:20]
    )
    result_df = run_on(queries.beta_to_index, raw_bars=bars)
    expected = [("INVERSE", 20, -2.0, 0.0, -1.0), ("FLAT", 20, 0.0, 0.0, None)]
    assert_same_rows(
        result_df.select("ticker", "pairs", "beta", "alpha", "correlation"), expected
    )

    watchlist = [
        {"list_pos": position, "symbol": symbol}
        for position, symbol in enumerate(["^ZQX"] * 2)
    ]
    result_df = run_on(
        queries.watchlist_correlations, raw_bars=bars, watchlist=watchlist
    )
    expected = [("INVERSE", 20, -2 * LN2**2 * 20 / 19, -1.0), ("FLAT", 20, 0.0, None)]
    assert_same_rows(
        result_df.select("ticker", "common_days", "covariance", "correlation"), expected
    )


def test_ema_is_seeded_with_first_close(run_on):
    result_df = run_on(
        queries.exponential_averages, raw_bars=make_price_history("A", [1, 352])
    )
    expected = [(1.0, 1.0, 0.0, 0.0), (55.0, 27.0, 28.0, 5.6)]
    assert_same_rows(
        result_df.select("ema_12", "ema_26", "macd", "macd_signal"), expected
    )


def test_rsi_starts_at_fifteenth_bar(run_on):
    bars = make_price_history("A", [*range(1, 16), 2]) + make_price_history(
        "FLAT", [5] * 15
    )
    expected = [
        ("A", day(15), 1.0, 100.0),
        ("A", day(16), 13 / 14, 50.0),
        ("FLAT", day(15), 0.0, 50.0),
    ]
    result_df = run_on(queries.relative_strength, raw_bars=bars)
    assert_same_rows(
        result_df.select("ticker", "trade_date", "avg_gain", "rsi_14"), expected
    )


def test_autoregression_forecasts_reversal_for_alternating_prices(run_on):
    bars = (
        make_price_history("A", [1, 2] * 11)
        + make_price_history("FLAT", [5] * 22)
        + make_price_history("SHORT", [1, 2] * 10)
    )
    result_df = run_on(ticker_autoregression, raw_bars=bars)
    columns = ["ticker", "pairs", "intercept", "slope", "last_date", "forecast_price"]
    assert_same_rows(result_df.select(columns), [("A", 20, 0.0, -1.0, day(22), 1.0)])
