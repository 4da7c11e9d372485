"""Named indicator and statistics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics import (
    bars,
    comovement,
    extremes,
    factor,
    market,
    risk,
    series,
    signals,
    sketches,
    smoothing,
)
from barwright.defaults import INDEX_SYMBOL
from barwright.sources.tables import read_table


def adjustment_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect dividends and splits, which change the close without a real gain or loss."""
    return bars.detect_corporate_actions(_read_bars(spark, sf_dir))


def adjusted_daily_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily bars with their moving average and delta, adjusted for dividends and splits."""
    return bars.back_adjust_bars(_read_bars(spark, sf_dir))


def period_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample daily bars to weeks, months, quarters and years."""
    return bars.resample_bars(_read_bars(spark, sf_dir))


def filled_close_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return closes per ticker and trading day, with gaps forward-filled."""
    return bars.forward_fill_closes(_read_bars(spark, sf_dir))


def moving_average_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect crossovers of the 5-bar and 20-bar moving averages."""
    return signals.detect_crossovers(_read_bars(spark, sf_dir))


def ma_signal_forward_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise growth 1, 5 and 20 bars after a close above or below its 5-bar moving average."""
    return signals.compute_forward_growth(_read_bars(spark, sf_dir))


def price_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect streaks of three or more consecutive gains or losses."""
    return signals.detect_streaks(_read_bars(spark, sf_dir))


def volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect days with more than three times the ticker's trailing median volume."""
    return signals.detect_volume_spikes(_read_bars(spark, sf_dir))


def trailing_year_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each bar's 52-week high and low, and flag new highs and lows."""
    return extremes.compute_rolling_extremes(_read_bars(spark, sf_dir))


def daily_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and losers."""
    return market.rank_top_movers(_read_bars(spark, sf_dir))


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily market breadth and the advance-decline line."""
    return market.compute_market_breadth(_read_bars(spark, sf_dir))


def liquidity_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank stocks by monthly traded value and measure trading concentration."""
    return market.rank_by_liquidity(_read_bars(spark, sf_dir))


def equal_weight_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an equal-weight index of all stocks."""
    return market.compute_equal_weight_index(_read_returns(spark, sf_dir))


def rolling_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily returns and their annualised 20-day volatility."""
    return risk.volatility(_read_returns(spark, sf_dir))


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(
        series.get_adjusted_prices(read_table(spark, sf_dir, "raw_bars"))
    )


def beta_to_index(
    spark: SparkSession, sf_dir: str, index: str = INDEX_SYMBOL
) -> DataFrame:
    """Compute each ticker's beta to the market index."""
    return risk.compute_betas(_read_returns(spark, sf_dir), index)


def watchlist_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each watchlist symbol with every other ticker to find hedges and substitutes."""
    symbols = read_table(spark, sf_dir, "watchlist").select("symbol")
    return risk.compute_correlations(_read_returns(spark, sf_dir), symbols)


def exponential_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages, MACD and its signal line."""
    return smoothing.compute_macd(_read_bars(spark, sf_dir))


def relative_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return smoothing.compute_rsi(_read_bars(spark, sf_dir))


def comovement_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group tickers that are linked, directly or transitively, by similar returns."""
    return comovement.linked_groups(_read_returns(spark, sf_dir))


def near_duplicate_ticker_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs with near-duplicate returns, e.g. share classes or aliases of one instrument."""
    return comovement.twins(_read_returns(spark, sf_dir))


def market_factor_loadings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ticker's loading on the first principal component of returns."""
    return factor.factor_loadings(_read_returns(spark, sf_dir))


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns for each month."""
    return sketches.estimate_monthly_quantiles(_read_returns(spark, sf_dir))


def approx_refetch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars across overlapping downloads."""
    return sketches.estimate_refetch_counts(read_table(spark, sf_dir, "vendor_quotes"))


def _read_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return series.daily_bars(read_table(spark, sf_dir, "raw_bars"))


def _read_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return series.log_returns(read_table(spark, sf_dir, "raw_bars"))
