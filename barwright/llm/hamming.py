"""Find all 64-bit fingerprint pairs within a Hamming distance using deletion-variant signatures.

When split into ``distance // 2 + 1`` segments, two matching fingerprints have a segment that
differs in at most one bit (Zhang et al., "HmSearch", 2013). Fingerprints that share a segment value
form a cell. Each cell is indexed by its single-wildcard variants, and an equi-join on these finds
cells one bit apart. A variant belongs to at most two cells, so that join has no hot keys.

Each cell is paired with itself and each such neighbour, and their members are compared pairwise.
If both cells are oversized, as happens with many near-duplicates, the cell pair instead becomes a
bucket that is searched recursively on the bits outside the segment. No matches are lost.

Neither side of a join is broadcast. Spark estimates the size of exploded rows from their source
rows, so it would mistake millions of variants for a small table and collect them in one process.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from barwright.operators.salting import SaltedJoiner
from barwright.sources.workspace import Workspace

MAX_PAIRWISE_BUCKET_SIZE = 128
# Codes this short have too few distinct values to form large cells, so they are not split further.
MIN_CODE_BITS = 8


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, max_paired: int = MAX_PAIRWISE_BUCKET_SIZE
) -> DataFrame:
    """Return ``(fingerprint, other)`` for all distinct fingerprints within ``distance`` bits.

    The input must be unique on ``fingerprint``. A pair may appear more than once and in either
    order. ``max_paired`` only affects the recursion depth at which a pair is found, not whether.
    """
    if not 0 <= distance < 2 * MIN_CODE_BITS:
        raise ValueError(
            f"The distance must be from 0 to {2 * MIN_CODE_BITS - 1}: {distance}"
        )
    workspace = Workspace(fingerprints.sparkSession, "hamming")
    segment_count = distance // 2 + 1
    codes = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS code"
    )
    width, matches = 64, []
    while True:
        segments = _assign_cells(codes, width, segment_count)
        members = SaltedJoiner(segments, ["cell"], ["fingerprint"])
        cell_pairs = _find_candidate_cell_pairs(segments, -(-width // segment_count))
        cell_pairs = workspace.store(cell_pairs, f"meetings_{width}")
        is_oversized = (col("smaller_size") > max_paired) & lit(width > MIN_CODE_BITS)
        matches.append(
            _verify_candidates(cell_pairs.filter(~is_oversized), members, distance)
        )
        if cell_pairs.filter(is_oversized).isEmpty():
            return reduce(DataFrame.union, matches)
        width -= width // segment_count
        codes = workspace.store(
            _buckets(cell_pairs.filter(is_oversized), members), f"codes_{width}"
        )


def _assign_cells(codes: DataFrame, width: int, segment_count: int) -> DataFrame:
    """Return one row per code segment: its ``cell``, and the remaining bits packed in ``rest``."""
    boundaries = [width * i // segment_count for i in range(segment_count + 1)]
    segments = [
        struct(
            _cell_key(xxhash64("bucket", lit(low)), _bits(low, high)).alias("cell"),
            _bits(0, low).bitwiseOR(shiftleft(_bits(high, width), low)).alias("rest"),
        )
        for low, high in pairwise(boundaries)
    ]
    return codes.select("fingerprint", inline(array(*segments)))


def _find_candidate_cell_pairs(members: DataFrame, segment_bits: int) -> DataFrame:
    """Return pairs of cells that are equal or one bit apart, with the ``smaller`` cell first."""
    cells = members.groupBy("cell.space", "cell.value").agg(count("*").alias("size"))
    wildcards = cells.withColumn("wildcard", explode(lit(list(range(segment_bits)))))
    variants = wildcards.selectExpr(
        "space",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) AS hidden",
        "size",
    )
    join_keys = ["space", "wildcard", "variant"]
    bit_clear = variants.filter("hidden = 0").select(
        *join_keys, col("size").alias("clear_size")
    )
    bit_set = variants.filter("hidden = 1").select(
        *join_keys, col("size").alias("raised_size")
    )
    clear_cell = _cell_key(col("space"), col("variant"))
    set_cell = _cell_key(col("space"), expr("variant | shiftleft(1L, wildcard)"))
    clear_is_smaller = col("clear_size") <= col("raised_size")
    neighbours = bit_clear.join(bit_set.hint("merge"), join_keys).select(
        when(clear_is_smaller, clear_cell).otherwise(set_cell).alias("smaller"),
        when(clear_is_smaller, set_cell).otherwise(clear_cell).alias("larger"),
        least("clear_size", "raised_size").alias("smaller_size"),
    )
    same_cell = _cell_key(col("space"), col("value"))
    return neighbours.union(
        cells.filter("size > 1").select(same_cell, same_cell, "size")
    )


def _verify_candidates(
    cell_pairs: DataFrame, members: SaltedJoiner, distance: int
) -> DataFrame:
    """Join the smaller cell's members to the larger cell's and keep pairs within ``distance``."""
    cell_mapping = cell_pairs.selectExpr("smaller AS cell", "larger")
    candidates = members.join(cell_mapping.hint("merge")).selectExpr(
        "larger AS cell", "cell = larger AS at_home", "fingerprint AS other"
    )
    return (
        members.join(candidates.hint("merge"))
        .filter(f"bit_count(fingerprint ^ other) BETWEEN 1 AND {distance}")
        .filter("NOT at_home OR fingerprint < other")
        .select("fingerprint", "other")
    )


def _buckets(cell_pairs: DataFrame, members: SaltedJoiner) -> DataFrame:
    """Build one bucket per cell pair, containing the remaining bits of both cells' members."""
    cells = cell_pairs.select(
        xxhash64("smaller", "larger").alias("bucket"),
        explode(array_distinct(array("smaller", "larger"))).alias("cell"),
    )
    return members.join(cells.hint("merge")).selectExpr(
        "fingerprint", "bucket", "rest AS code"
    )


def _cell_key(namespace: Column, value: Column) -> Column:
    """Build a cell key from a segment value and its (bucket, segment) namespace."""
    return struct(namespace.alias("space"), value.alias("value"))


def _bits(low: int, high: int) -> Column:
    """Extract bits ``[low, high)`` of the ``code`` column as an integer."""
    if high - low == 64:
        return col("code")
    return shiftrightunsigned("code", low).bitwiseAND((1 << (high - low)) - 1)
