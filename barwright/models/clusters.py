"""K-means clustering of tickers by mean return and volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    max_by,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from barwright.analytics.series import MIN_RETURNS
from barwright.functions.numbers import is_non_constant
from barwright.sources.workspace import checkpoint_rows

DEFAULT_NUM_CLUSTERS = 5
FEATURE_COLUMNS = ("mean_return", "volatility")

type Centre = list[float]


def cluster_tickers_by_risk(
    returns: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each ticker's mean return, volatility and cluster. Cluster 0 is the least volatile."""
    ticker_stats = checkpoint_rows(
        returns.groupBy("ticker")
        .agg(
            count("*").alias("returns"),
            avg("log_return").alias("mean_return"),
            stddev_samp("log_return").alias("volatility"),
        )
        .filter(col("returns") >= MIN_RETURNS)
        .drop("returns")
    )
    points = ticker_stats.withColumn("point", _standardise_features(ticker_stats))
    centroids = sorted(
        _fit_centroids(points, num_clusters, seed), key=lambda centroid: centroid[::-1]
    )
    return points.select(
        *ticker_stats.columns, _nearest(centroids)["id"].alias("cluster_id")
    )


def _standardise_features(ticker_stats: DataFrame) -> Column:
    """Scale both features to zero mean and unit variance so that neither dominates the distance."""
    moments = ticker_stats.agg(
        *(
            struct(avg(name), when(is_non_constant(name), stddev_pop(name)))
            for name in FEATURE_COLUMNS
        )
    ).first()
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
        )
    )


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[Centre]:
    """Fit k-means centroids, reseeding each empty cluster with the farthest point."""
    distinct_points = [
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    ]
    if len(distinct_points) <= num_clusters:
        return distinct_points or [[0.0] * len(FEATURE_COLUMNS)]

    features = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_clusters, maxIter=200, tol=1e-3, seed=seed).fit(features)
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    while len(centroids) < num_clusters:
        centroids.append(
            points.agg(max_by("point", _nearest(centroids)["distance"])).first()[0]
        )
    return centroids


def _nearest(centroids: list[Centre]) -> Column:
    def build_candidate(cluster_id: int, centroid: Centre) -> Column:
        squared_distance = sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return struct(squared_distance.alias("distance"), lit(cluster_id).alias("id"))

    return array_min(
        array(
            *(
                build_candidate(*indexed_centroid)
                for indexed_centroid in enumerate(centroids)
            )
        )
    )
