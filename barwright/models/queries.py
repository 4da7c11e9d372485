"""Named model queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.analytics.series import daily_bars, log_returns
from barwright.defaults import TRAINING_CUTOFF
from barwright.models.autoregression import fit_autoregressions
from barwright.models.bad_ticks import detect_outlier_bars
from barwright.models.clusters import cluster_tickers_by_risk
from barwright.models.garch import fit_garch
from barwright.models.next_day import forecast_volume, score_direction
from barwright.sources.tables import read_table


def next_day_direction(
    spark: SparkSession, sf_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a next-day rise from the cutoff on, training on earlier data."""
    return score_direction(log_returns(read_table(spark, sf_dir, "raw_bars")), cutoff)


def next_day_volume(
    spark: SparkSession, sf_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast next-day log volume from the cutoff on, training on earlier data."""
    return forecast_volume(daily_bars(read_table(spark, sf_dir, "raw_bars")), cutoff)


def ticker_autoregression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each ticker's next adjusted close with an autoregressive model of its returns."""
    return fit_autoregressions(log_returns(read_table(spark, sf_dir, "raw_bars")))


def volatility_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast next-day volatility with a GARCH(1,1) model per ticker."""
    return fit_garch(log_returns(read_table(spark, sf_dir, "raw_bars")))


def ticker_risk_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group tickers into five clusters by mean return and volatility."""
    return cluster_tickers_by_risk(log_returns(read_table(spark, sf_dir, "raw_bars")))


def bad_tick_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bars that pass the validation rules but are outliers relative to their neighbours."""
    return detect_outlier_bars(read_table(spark, sf_dir, "raw_bars"))
