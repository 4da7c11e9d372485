"""Tests that compare the core operators with plain Python on random data."""

from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from barwright.operators.carry import carry_across_ranges, carry_forward
from barwright.operators.components import find_connected_components
from barwright.operators.joins import (
    ValueFilter,
    semi_join,
    join_on_low_cardinality_key,
    anti_join,
)
from barwright.operators.pivots import build_similarity_forest, assign_tile_pairs
from barwright.operators.ranking import rank_with_totals
from barwright.operators.similarity import SearchPlan, find_similar_pairs
from barwright.operators.skew import apply_by_group_size, assign_range_buckets
from tests.compare import assert_same_rows
from tests.rows import values

EVENT_SCHEMA = {"key": "string", "turn": "int", "value": "int"}
VECTOR_SCHEMA = {"id": "string", "axes": "array<int>", "values": "array<double>"}


@pytest.fixture(scope="module")
def events():
    """Return skewed rows with one hot key and mostly null values."""
    rng = Random(1)
    keys = rng.choices(["hot", "rare", None], [20, 1, 2], k=400)
    return [
        (key, seq, seq if seq % 170 == 30 else None) for seq, key in enumerate(keys)
    ]


@pytest.mark.parametrize("carry", [carry_forward, carry_across_ranges])
def test_forward_fills_values_per_key(spark, many_tasks, events, carry):
    latest_by_key, expected = {}, []
    for key, seq, value in events:
        latest_by_key[key] = latest_by_key.get(key) if value is None else value
        expected.append((key, seq, latest_by_key[key]))
    assert_same_rows(
        carry(values(spark, EVENT_SCHEMA, events), ["key"], ["turn"], "value"), expected
    )


def test_range_buckets_split_hot_key_evenly(spark, many_tasks, events):
    bucket_sizes_df = (
        assign_range_buckets(values(spark, EVENT_SCHEMA, events), "key", "turn")
        .groupBy("range_no")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 2 * len(events) / many_tasks


def test_ranks_and_running_totals_continue_across_range_buckets(
    spark, many_tasks, events
):
    rows = [(key or "none", seq, seq % 7) for key, seq, _ in events]
    expected = []
    for key in ("hot", "rare", "none"):
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[2], row[1])
        )
        running_totals = list(accumulate(row[2] for row in group))
        expected += [
            (*row, i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(group)
        ]
    order_by = [desc("value"), col("turn")]
    ranked_df = rank_with_totals(
        values(spark, EVENT_SCHEMA, rows), "key", order_by, "value"
    )
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize(
    ("max_rows", "large"), [(400, set()), (100, {"hot"}), (1, {"hot", "rare", None})]
)
def test_rows_are_routed_by_group_size(spark, events, max_rows, large):
    def make_flag_transform(is_large):
        return lambda df: df.withColumn("is_large", lit(is_large))

    events_df = values(spark, EVENT_SCHEMA, events)
    flagged_df = apply_by_group_size(
        events_df,
        "key",
        make_flag_transform(False),
        make_flag_transform(True),
        max_rows,
    )
    assert_same_rows(flagged_df, [(*row, row[0] in large) for row in events])


def test_semi_and_anti_joins_are_null_safe(spark, events):
    events_df = values(spark, EVENT_SCHEMA, events)
    null_keys_df = values(spark, EVENT_SCHEMA, [(None, 0, 0)] * 2)
    assert_same_rows(
        semi_join(events_df, null_keys_df, ["key"]),
        [row for row in events if not row[0]],
    )
    assert_same_rows(
        anti_join(events_df, null_keys_df, ["key"]), [row for row in events if row[0]]
    )


@pytest.mark.parametrize("max_literals", [1, 10])
def test_value_filter_result_is_independent_of_literal_limit(
    spark, events, max_literals
):
    allowed_df = values(
        spark, {"name": "string"}, [("rare",), ("rare",), ("other",), (None,)]
    )
    filtered_df = ValueFilter(allowed_df, max_literals).filter(
        values(spark, EVENT_SCHEMA, events), "key"
    )
    assert_same_rows(filtered_df, [row for row in events if row[0] == "rare"])


def test_join_falls_back_to_salting_above_broadcast_limit(spark, events):
    events_df = values(spark, EVENT_SCHEMA, events)
    lookup_df = values(
        spark, {"key": "string", "tag": "int"}, [("hot", 1), ("hot", 2), ("x", 3)]
    )
    joined_df = join_on_low_cardinality_key(
        events_df, lookup_df, "key", "turn", max_broadcast_rows=2
    )
    assert_same_rows(joined_df, events_df.join(lookup_df, "key"))


@pytest.mark.parametrize("edges_per_task", [9, 1000])
def test_connected_components_of_random_chain_star_and_self_loop(spark, edges_per_task):
    chain = Random(1).sample(range(20), 20)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 150)), (200, 200)]
    components_df = find_connected_components(
        values(spark, {"a": "int", "b": "int"}, edges), edges_per_task
    )
    expected = [(node, 0) for node in range(1, 20)] + [
        (node, 100) for node in range(101, 151)
    ]
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize(
    "plan",
    [
        SearchPlan(bits=1, bands=9, tile_rows=16),
        SearchPlan(bits=5, bands=30, tile_rows=6),
    ],
)
def test_similar_pairs_are_found_once_across_tiles_and_bands(spark, plan):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(12, 40))[rng.integers(0, 12, 80)] + rng.normal(
        0, 0.25, (80, 40)
    )
    dense[rng.random(dense.shape) < 0.03] = 0
    unit_vectors = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    cosines = [
        (a, b, float(unit_vectors[a] @ unit_vectors[b]))
        for a, b in combinations(range(80), 2)
    ]
    expected = [
        (f"{a:02}", f"{b:02}", cosine) for a, b, cosine in cosines if cosine >= 0.9
    ]

    sparse = [
        (f"{n:02}", np.flatnonzero(row) - 9, row[row != 0])
        for n, row in enumerate(dense)
    ]
    assert len(expected) > 100
    assert_same_rows(
        find_similar_pairs(values(spark, VECTOR_SCHEMA, sparse), 0.9, plan), expected
    )


def test_duplicate_vectors_are_linked_without_materializing_all_pairs(spark):
    duplicates_df = values(
        spark, VECTOR_SCHEMA, [(f"{n:03}", [1, 2], [1.0, 2.0]) for n in range(300)]
    )
    forest_df = build_similarity_forest(duplicates_df, 0.9, tile_rows=100)
    row_count, link_count = forest_df.agg(count("*"), F.sum("links")).first()
    assert row_count <= 3 * 300 and link_count == 300 * 299


@pytest.mark.parametrize(("noise", "most_compared"), [(0.15, 0.35), (1.0, 1.0)])
def test_angular_pruning_skips_tile_pairs_without_losing_links(
    spark, noise, most_compared
):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(8, 12))[rng.integers(0, 8, 400)] + rng.normal(
        0, noise, (400, 12)
    )
    dense[rng.random(dense.shape) < 0.02] = 0
    unit_vectors = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    degrees = (unit_vectors @ unit_vectors.T >= 0.8).sum(axis=1) - 1
    sparse = [
        (f"{n:03}", np.flatnonzero(row), row[row != 0]) for n, row in enumerate(dense)
    ]
    vectors_df = values(spark, VECTOR_SCHEMA, sparse)

    link_counts_df = (
        build_similarity_forest(vectors_df, 0.8, tile_rows=16)
        .groupBy("id")
        .sum("links")
    )
    assert_same_rows(
        link_counts_df, [(f"{n:03}", int(degrees[n])) for n in np.flatnonzero(degrees)]
    )
    tile_pairs = (
        assign_tile_pairs(vectors_df, 0.8, tile_rows=16)
        .select("tile", "partner")
        .distinct()
        .collect()
    )
    compared_pairs = set(tile_pairs) & {(partner, tile) for tile, partner in tile_pairs}
    assert (
        len(compared_pairs)
        <= most_compared * len({tile for tile, _ in tile_pairs}) ** 2
    )


def test_signature_bits_increase_with_dataset_size():
    small_plan, large_plan = (
        SearchPlan.cheapest(size, 0.95, 0.001) for size in (10**5, 10**9)
    )
    assert 0 < small_plan.bits < large_plan.bits
