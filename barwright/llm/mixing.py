"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The schedule is a sequence of slots. Each slot's golden-ratio point falls in one
source's interval of the cumulative weights, and that source's n-th slot is assigned its n-th block.
Any contiguous range of slots therefore approximates the target proportions.

Documents and slots are ranked in shards, so no source is processed by a single task. Global sorts
are limited to the per-source summary and the few slots by which each source misses its quota.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    row_number,
    shiftright,
    try_divide,
    try_element_at,
    when,
)

from barwright.llm.documents import (
    document_key,
    join_by_document_key,
    text_or_empty,
    uniform_hash,
    word_count,
)
from barwright.operators.joins import null_safe_join
from barwright.operators.salting import SaltedJoiner
from barwright.sources.workspace import Workspace

GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2
SHARDS_PER_PARTITION = 4

_CONTENT_COLUMNS = ("text", "source")

type Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``targets`` has one row per source, and ``sizes`` joins it to each document's ``row_no``.
    ``pieces`` defines the mixture, in ``slot`` and ``slot_offset`` order: each row selects
    ``n_words`` words of a document, starting at ``first_word``, in a given ``epoch`` of its source.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def account(self) -> DataFrame:
        """Report each input row's size, source size, source target and number of sampled words."""
        usage = self.pieces.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.sizes.join(usage, "row_no", "left")
        return joined.fillna({"taken": 0}).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, once for each time they are sampled.

        Texts are never truncated: the document that crosses its source's target is included if at
        least half of it is sampled. Each partition is a random subset, sorted in schedule order.
        """
        occurrences = (
            self.pieces.groupBy("key", "row_no", "epoch", "size")
            .agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
            .filter("2 * taken >= size")
        )
        sampled = join_by_document_key(
            self.docs, _CONTENT_COLUMNS, occurrences, "inner", distinct=True
        )
        return sampled.sortWithinPartitions("slot", "key").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned cyclically to the sources in code-point order. Null is a valid source and
    sorts last. Each source is capped at ``max_epochs`` epochs, and the excess is redistributed to
    the others by weight. Targets are met to the nearest word, and the result is deterministic.

    Null and empty texts have size 0 and are never sampled; long texts span multiple blocks.
    Duplicate rows and rows with null ids are treated as ordinary documents, and ties in the shuffle
    order are broken by id. Other columns have no effect, and empty input returns an empty mixture.
    """
    if block_words < 1 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "Blocks need at least one word, and budget and epochs cannot be negative"
        )
    workspace = Workspace(docs.sparkSession, "mixture")
    sizes = docs.select(
        monotonically_increasing_id().alias("row_no"),
        document_key(*_CONTENT_COLUMNS),
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    sizes = workspace.store(sizes, "sizes")
    targets = _allocate_source_targets(sizes, weights, budget, max_epochs)
    targets = targets.withColumn("blocks", ceil(col("quota") / block_words))
    targets = workspace.store(targets, "targets")
    schedule = _rebalance_slots(
        workspace.store(_assign_ranked_slots(targets), "slots"), targets
    )
    sizes = SaltedJoiner(sizes, ["source"], ["row_no"]).join(targets)
    pieces = null_safe_join(
        _split_into_blocks(sizes, block_words, seed), schedule, ["source", "block"]
    )
    return Mixture(docs, sizes, targets, pieces)


def _allocate_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: equal words per unit weight, up to each cap.

    Sources are sorted in saturation order. Each yields a candidate level by assuming that exactly
    the preceding sources are capped. Every candidate is a lower bound, and the maximum is exact.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _source_weight(weights))
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_window = Window.orderBy(try_divide(cap, "weight"), "source")
    global_window = Window.partitionBy()
    words_left = budget * F.sum("source_size").over(global_window) - _exclusive_cumsum(
        cap, saturation_window
    )
    weight_left = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn("level", try_divide(words_left, weight_left))
        .select(
            "source", "source_size", least(cap, level * col("weight")).alias("target")
        )
        .withColumn("quota", F.round("target").cast("long"))
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError(f"Weights must be given and cannot be negative: {weights}")
    if isinstance(weights, Mapping):
        map_keys = lit([name for name in weights if name is not None]).cast(
            "array<string>"
        )
        map_values = lit(
            [float(weight) for name, weight in weights.items() if name is not None]
        )
        lookup = try_element_at(
            map_from_arrays(map_keys, map_values.cast("array<double>")), "source"
        )
        fallback = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            0.0
        )
        return coalesce(lookup, fallback)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(value) for value in values])[source_index % len(values)]


def _assign_ranked_slots(targets: DataFrame) -> DataFrame:
    """Return ``(slot, source, block)``: each slot's source and its rank within that source.

    The range lookup of a slot's point in the cumulative weights runs as an equi-join on a grid with
    as many cells as there are sources.
    """
    n_slots, source_count = targets.agg(F.sum("blocks"), count("*")).first()
    n_slots = n_slots or 0
    cell_width = n_slots // max(source_count, 1) + 1
    intervals = (
        targets.filter("blocks > 0")
        .withColumn("low", _exclusive_cumsum(col("blocks"), Window.orderBy("source")))
        .selectExpr("source", "low", "low + blocks - 1 AS high")
        .selectExpr(
            "*",
            f"explode(sequence(low DIV {cell_width}, high DIV {cell_width})) AS cell",
        )
    )
    slots = (
        targets.sparkSession.range(n_slots)
        .select(
            col("id").alias("slot"),
            floor(_golden_ratio_point("id") * n_slots).alias("point"),
        )
        .withColumn("cell", expr(f"point DIV {cell_width}"))
        .join(intervals, "cell")
        .filter("point BETWEEN low AND high")
        .selectExpr("slot", "source", f"slot / {max(n_slots, 1)} AS turn", "1L AS size")
    )
    ranked = _with_offsets(slots, ["source"], ["slot"])
    return ranked.selectExpr("slot", "source", "offset AS block")


def _golden_ratio_point(index_col: str) -> Column:
    """Return the fractional part of ``index_col`` times the golden ratio conjugate.

    The index is split into high and low bits to preserve precision for large values.
    """
    high = shiftright(index_col, 20)
    low = col(index_col).bitwiseAND((1 << 20) - 1)
    return (
        high * ((1 << 20) * GOLDEN_RATIO_CONJUGATE % 1) + low * GOLDEN_RATIO_CONJUGATE
    ) % 1


def _rebalance_slots(slots: DataFrame, targets: DataFrame) -> DataFrame:
    """Reassign surplus slots from sources over their quota to sources under it.

    Low discrepancy limits this to a few slots per source, regardless of schedule length.
    """
    quotas = targets.select("source", "blocks")
    slots = SaltedJoiner(slots, ["source"], ["slot"]).join(quotas)
    surplus_slots = slots.filter("block >= blocks").select(
        "slot", row_number().over(Window.orderBy("slot")).alias("number")
    )
    slot_counts = slots.groupBy("source").agg(count("*").alias("granted"))
    unassigned_blocks = (
        null_safe_join(quotas, slot_counts, ["source"], "left")
        .fillna({"granted": 0})
        .filter("granted < blocks")
        .selectExpr("source", "explode(sequence(granted, blocks - 1)) AS block")
        .withColumn("number", row_number().over(Window.orderBy("block", "source")))
    )
    reassigned_slots = surplus_slots.join(unassigned_blocks, "number").drop("number")
    return slots.filter("block < blocks").drop("blocks").unionByName(reassigned_slots)


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's shuffled documents at block boundaries, up to the source's quota."""
    doc_epochs = (
        sizes.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) DIV source_size))"))
        .withColumn("turn", uniform_hash(lit(seed), "epoch", "key"))
    )
    return (
        _with_offsets(doc_epochs, ["source", "epoch"], ["key", "row_no"])
        .withColumn("begin", expr("epoch * source_size + offset"))
        .filter("begin < quota")
        .withColumn("end", expr("least(begin + size, quota)"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
        .withColumn("cut", expr(f"greatest(begin, block * {block_words})"))
        .selectExpr(
            *("row_no", "key", "source", "size", "epoch", "block"),
            f"cut % {block_words} AS slot_offset",
            "cut - begin AS first_word",
            f"least(end, (block + 1) * {block_words}) - cut AS n_words",
        )
    )


def _with_offsets(
    df: DataFrame, group_cols: list[str], tiebreakers: list[str]
) -> DataFrame:
    """Add ``offset``, the exclusive cumulative sum of ``size`` per group, ordered by ``turn``.

    ``turn`` is uniformly distributed in [0, 1), so bucketing it splits groups into balanced shards.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn(
        "shard", floor(col("turn") * (SHARDS_PER_PARTITION * n_partitions))
    )
    shard_cols = [*group_cols, "shard"]
    shard_offset = _exclusive_cumsum(
        col("size"), Window.partitionBy(*group_cols).orderBy("shard")
    )
    row_offset = _exclusive_cumsum(
        col("size"), Window.partitionBy(*shard_cols).orderBy("turn", *tiebreakers)
    )
    shard_sizes = df.groupBy(*shard_cols).agg(F.sum("size").alias("size"))
    base_offsets = shard_sizes.select(*shard_cols, shard_offset.alias("base"))
    joined = null_safe_join(
        df.withColumn("offset", row_offset), base_offsets, shard_cols
    )
    return joined.withColumn("offset", col("base") + col("offset")).drop(
        "shard", "base"
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
