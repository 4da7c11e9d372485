"""Tests that compare salted joins and the Bloom filter with plain joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barwright.operators import salting
from barwright.operators.components import find_connected_components
from barwright.operators.joins import null_safe_join, possibly_having_key
from barwright.operators.salting import SaltedJoiner
from tests.compare import assert_same_rows

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame whose keys are one third 0, one third null and one third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(ROW_COUNT).selectExpr("id", key_expr)


@pytest.fixture
def partners(spark):
    return spark.range(40).selectExpr("nullif(id DIV 2, 1) AS key", "id AS partner")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(small_tasks, skewed, partners, how):
    salted_df = SaltedJoiner(skewed, ["key"], ["id"]).join(partners, how)
    assert_same_rows(salted_df, null_safe_join(skewed, partners, ["key"], how))


def test_salting_distributes_hot_keys_without_aqe(
    configure, monkeypatch, skewed, partners
):
    monkeypatch.setattr(salting, "MAX_GROUP_ROWS", 100)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")

    def get_max_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    unique_keys_df = partners.filter("partner % 2 = 0")
    assert (
        get_max_partition_rows(null_safe_join(skewed, unique_keys_df, ["key"], "left"))
        >= ROW_COUNT / 3
    )
    assert (
        get_max_partition_rows(
            SaltedJoiner(skewed, ["key"], ["id"]).join(unique_keys_df, "left")
        )
        < ROW_COUNT / 8
    )


def test_salted_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="different types"):
        SaltedJoiner(skewed, ["key"], ["id"]).join(skewed.selectExpr("int(key) AS key"))


def test_connected_components_with_high_degree_node(spark, small_tasks):
    edges_df = spark.range(1, 300).selectExpr("id", "if(id < 4, id - 1, 3) AS other")
    assert dict(find_connected_components(edges_df, 5).collect()) == dict.fromkeys(
        range(1, 300), 0
    )


@pytest.mark.parametrize(("words", "most"), [(1, ROW_COUNT), (64, 400)])
def test_bloom_filter_has_no_false_negatives(spark, words, most):
    df = spark.range(ROW_COUNT).selectExpr("id", "nullif(id, 0) AS key")
    candidates = possibly_having_key(
        df, df.filter("id % 20 = 0"), ["key"], words
    ).collect()
    assert {row.id for row in candidates} >= set(range(0, ROW_COUNT, 20)) and len(
        candidates
    ) <= most
    assert possibly_having_key(df, df.limit(0), ["key"], words).isEmpty()
