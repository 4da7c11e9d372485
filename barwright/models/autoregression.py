"""Per-ticker AR(1) models, fitted with Spark's regression aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, max_by, regr_intercept, regr_slope

from barwright.analytics.series import MIN_RETURNS
from barwright.functions.numbers import is_non_constant
from barwright.operators.history import previous


def fit_autoregressions(returns: DataFrame) -> DataFrame:
    """Regress each ticker's log return on its previous return and forecast the next price."""
    next_return = col("intercept") + col("slope") * col("last_return")
    return (
        returns.withColumn("return_before", previous("log_return"))
        .filter(col("return_before").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("pairs"),
            regr_intercept("log_return", "return_before").alias("intercept"),
            regr_slope("log_return", "return_before").alias("slope"),
            F.max("trade_date").alias("last_date"),
            max_by("price", "trade_date").alias("last_price"),
            max_by("log_return", "trade_date").alias("last_return"),
            is_non_constant("return_before").alias("can_be_fitted"),
        )
        .filter((col("pairs") >= MIN_RETURNS) & col("can_be_fitted"))
        .withColumn("forecast_price", col("last_price") * exp(next_return))
        .drop("last_price", "last_return", "can_be_fitted")
    )
