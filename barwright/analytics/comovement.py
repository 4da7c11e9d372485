"""Ticker co-movement: cosine similarity of returns over all dates, with missing returns as 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, zeroifnull

from barwright.analytics.series import build_return_vectors
from barwright.operators.components import find_connected_components
from barwright.operators.joins import null_safe_join
from barwright.operators.pivots import build_similarity_forest
from barwright.operators.similarity import TILE_ROWS, SearchPlan, find_similar_pairs
from barwright.sources.workspace import checkpoint_rows

NEAR_DUPLICATE_SIMILARITY = 0.95
NEAR_DUPLICATE_MISS_RATE = 0.001

GROUP_SIMILARITY = 0.75


def twins(
    returns: DataFrame, threshold: float = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Find ticker pairs with near-duplicate returns and report their exact similarity.

    The search is hash-based and approximate: the false negative rate is 0.1% at the threshold and
    lower for more similar pairs.
    """
    vectors = _build_nonzero_vectors(returns)
    plan = SearchPlan.cheapest(vectors.count(), threshold, NEAR_DUPLICATE_MISS_RATE)
    return find_similar_pairs(vectors, threshold, plan).toDF(
        "ticker_a", "ticker_b", "similarity"
    )


def linked_groups(
    returns: DataFrame, threshold: float = GROUP_SIMILARITY, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign each ticker to its connected component in the similarity graph.

    A single missed edge could split a component, so the search is exact at any input size.
    """
    vectors = _build_nonzero_vectors(returns)
    forest = checkpoint_rows(build_similarity_forest(vectors, threshold, tile_rows))
    roots = find_connected_components(
        forest.select("id", "connected_to")
    ).withColumnRenamed("node", "id")
    degrees = forest.groupBy("id").agg(F.sum("links").alias("links"))
    members = (
        vectors.select("id")
        .join(degrees, "id", "left")
        .join(roots, "id", "left")
        .withColumn("root", coalesce("root", "id"))
    )
    return null_safe_join(
        members, roots.groupBy("root").count(), ["root"], "left"
    ).select(
        col("id").alias("ticker"),
        col("root").alias("group_ticker"),
        (zeroifnull("count") + 1).alias("group_size"),
        zeroifnull("links").alias("links"),
    )


def _build_nonzero_vectors(returns: DataFrame) -> DataFrame:
    return checkpoint_rows(
        build_return_vectors(returns).filter(exists("values", lambda value: value != 0))
    )
