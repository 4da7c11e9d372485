"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even for long chains, never increases the edge count, and accesses a
node's neighbours only through an aggregate. Each task first contracts a bounded partition of the
edges to stars in memory, which saves most of the iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from barwright.operators.joins import null_safe_join
from barwright.operators.salting import SaltedJoiner
from barwright.session import pickle_module_by_value
from barwright.sources.workspace import Workspace

pickle_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return connected components as ``(node, root)`` rows, given a two-column edge list.

    The root is the component's minimum node and has no row of its own.
    """
    endpoint_columns = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    directed_edges = directed_edges.filter(col("node") != col("root"))
    workspace = Workspace(edges.sparkSession, "components")
    directed_edges = workspace.store(directed_edges, "edges")
    partitioned_edges = directed_edges.repartition(
        directed_edges.count() // edges_per_task + 1
    )
    directed_edges = workspace.store(
        partitioned_edges.mapInArrow(_contract_edges, directed_edges.schema), "pass_0"
    )
    workspace.remove("edges")
    iteration = 0
    while not _is_star_forest(directed_edges):
        directed_edges = workspace.store(
            _small_star(_large_star(directed_edges)), f"pass_{iteration + 1}"
        )
        workspace.remove(f"pass_{iteration}")
        iteration += 1
    return directed_edges


def find_min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node reachable from each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with a star forest that has the same connected components."""
    if not (buffered_batches := list(batches)):
        return
    edges = pa.concat_batches(buffered_batches)
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = find_min_reachable_nodes(len(nodes), left, right)
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = SaltedJoiner(edges, ["root"], ["node"]).join(min_neighbours, "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        null_safe_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, as_node)")
    is_unconverged = bool_or("as_node") & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
