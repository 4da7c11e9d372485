"""Next-bar prediction models, pooled across all tickers.

To avoid look-ahead bias, feature windows end at the current row, and a row is used for training
only if its label is also dated before the cutoff. Rows on or after the cutoff are scored.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    count_if,
    lead,
    lit,
    log,
    zeroifnull,
)

from barwright.functions.numbers import log_ratio
from barwright.operators.history import ticker_history_window, trailing_window, previous
from barwright.sources.workspace import checkpoint_rows

# Returns beyond about this size are compressed by asinh, so one bad price cannot dominate a fit.
TYPICAL_RETURN = 0.02
RIDGE_PENALTY = 0.001


def score_direction(returns: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of a positive next return by logistic regression on momentum."""
    scaled_return = asinh(col("log_return") / TYPICAL_RETURN)
    features = [scaled_return, avg(scaled_return).over(trailing_window(5))]
    label = (lead("log_return").over(ticker_history_window()) > 0).cast("double")
    train_df, test_df = _train_test_split(returns, features, label, cutoff)

    num_rows, num_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positive < num_rows:
        test_df = (
            LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((num_positive + 1) / (num_rows + 2))
    return test_df.select(
        "ticker",
        "trade_date",
        probability.alias("up_probability"),
        (col("label") == 1).alias("went_up"),
    )


def forecast_volume(bars: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the next bar's log volume by linear regression.

    The model predicts the deviation from the five-bar mean, so one set of weights serves thinly and
    heavily traded tickers alike. Without usable training data, the forecast is that mean.
    """
    log_volume = log("volume_total")
    baseline = col("base")
    log_return = zeroifnull(log_ratio(col("closing_price"), col("close_before")))
    traded_bars = bars.filter(col("volume_total") > 0).withColumns(
        {
            "base": avg(log_volume).over(trailing_window(5)),
            "actual_log_volume": lead(log_volume).over(ticker_history_window()),
            "close_before": previous("closing_price"),
        }
    )
    features = [
        log_volume - baseline,
        *(
            avg(log_volume).over(window) - baseline
            for window in (
                trailing_window(2),
                trailing_window(20),
                ticker_history_window(),
            )
        ),
        asinh(F.abs(log_return) / TYPICAL_RETURN),
    ]
    label = col("actual_log_volume") - baseline
    train_df, test_df = _train_test_split(
        traded_bars, features, label, cutoff, "base", "actual_log_volume"
    )

    forecast = baseline
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        test_df = (
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
        forecast = baseline + col("prediction")
    return test_df.select(
        "ticker",
        "trade_date",
        forecast.alias("predicted_log_volume"),
        "actual_log_volume",
    )


def _train_test_split(
    df: DataFrame,
    features: list[Column],
    label: Column,
    cutoff: date,
    *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets at the cutoff, checkpointing to compute the windows once."""
    examples = df.select(
        "ticker",
        "trade_date",
        *extra_columns,
        array(*features).alias("features"),
        label.alias("label"),
        lead("trade_date").over(ticker_history_window()).alias("label_date"),
    )
    examples = checkpoint_rows(examples).withColumn(
        "features", array_to_vector("features")
    )
    cutoff_iso = cutoff.isoformat()
    return examples.filter(col("label_date") < cutoff_iso), examples.filter(
        col("trade_date") >= cutoff_iso
    )
