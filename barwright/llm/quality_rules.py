"""Quality filtering: two fixed thresholds, then robust outlier detection by language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from barwright.functions.evaluation import with_pushdown_barrier
from barwright.functions.identity import row_hash
from barwright.llm.documents import document_key, join_by_document_key
from barwright.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    quantize_coordinates,
    squared_distance,
)
from barwright.llm.text_statistics import compute_text_statistics
from barwright.operators.joins import null_safe_join
from barwright.operators.salting import SaltedJoiner
from barwright.sources.workspace import Workspace

# Maps each feature expression to its tolerance: the difference considered negligible.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_upper / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

_CONTENT_COLUMNS = ("lang", "text", "source")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    Estimates are fitted on the ``support`` fraction of a peer group, so the rest may be arbitrary
    outliers. ``level`` is the fraction of normally distributed documents that would be kept.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    level: float = 0.9999
    min_peers: int = 30


DEFAULT_RULES = QualityRules()


def judge_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Evaluate the quality rules for each input row.

    Returns ``doc_id``, the ``compute_text_statistics`` columns, ``base_failed``, ``distance`` and
    ``kept``.

    ``base_failed`` is true for texts that are null, empty, too short or too repetitive. Any other
    text is kept unless its Mahalanobis ``distance`` from its peer group is too large. Features are
    ratios over the full text, so long texts are not penalized. Peers share the same ``lang`` and
    ``source``, using null-safe equality. Groups smaller than ``min_peers`` fall back to the whole
    language, then the whole corpus. If none qualifies, the distance is null and the row is kept.

    Duplicate documents and rows count once per peer group and get the same result, so they cannot
    bias the estimates. Other columns are ignored, and empty input returns an empty result.
    """
    evaluated = _evaluate_rules(docs, rules)
    return evaluated.select("key.doc_id", *evaluated.drop("key").columns)


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass ``judge_quality``, preserving all columns."""
    rejected = _evaluate_rules(docs, rules).filter(~col("kept")).select("key")
    return join_by_document_key(docs, _CONTENT_COLUMNS, rejected, "left_anti").select(
        "row.*"
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    workspace = Workspace(docs.sparkSession, "quality_rules")
    stats = compute_text_statistics(
        docs, document_key(*_CONTENT_COLUMNS), "lang", "source"
    )
    stats = workspace.store(stats, "statistics")
    is_too_short = col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    df = stats.withColumn("base_failed", is_too_short | is_repetitive)
    df = df.withColumn(
        "x", when(~col("base_failed"), quantize_coordinates(*map(expr, FEATURES)))
    )

    peers = (
        df.filter(~col("base_failed"))
        .select("lang", "source", "key.digest", "x")
        .distinct()
    )
    peers = workspace.store(peers.drop("digest"), "peers")
    points = peers.select(explode(_scope_keys()).alias("scope"), "x")
    estimates = fit_mcd(points, list(FEATURES.values()), rules.support, rules.min_peers)
    workspace.remove("peers")
    group_estimates = workspace.store(
        _select_narrowest_estimates(stats, estimates), "norms"
    )

    max_distance = chi_square_quantile(rules.level, len(FEATURES)) ** 0.5
    is_outlier = coalesce(col("distance") > max_distance, lit(False))
    return (
        SaltedJoiner(df, ["lang", "source"], ["key"])
        .join(group_estimates, "left")
        .select(
            "*",
            with_pushdown_barrier(
                distance=F.round(sqrt(squared_distance(len(FEATURES))), 6)
            ),
        )
        .withColumn("kept", ~col("base_failed") & ~is_outlier)
        .drop("lang", "source", "x", "center", "precision")
    )


def _scope_keys() -> Column:
    """Return hashed grouping keys for the (language, source), language and corpus scopes."""
    scopes = row_hash(["lang", "source"]), row_hash(["lang"]), lit(0)
    return array(*(xxhash64(lit(level), scope) for level, scope in enumerate(scopes)))


def _select_narrowest_estimates(stats: DataFrame, estimates: DataFrame) -> DataFrame:
    """Select the estimate from the narrowest available scope for each language and source."""
    groups = stats.select("lang", "source").distinct()
    candidate_scopes = groups.select(
        "*", posexplode(_scope_keys()).alias("width", "scope")
    )
    return (
        null_safe_join(candidate_scopes, estimates, ["scope"])
        .groupBy("lang", "source")
        .agg(min_by(struct("center", "precision"), "width").alias("estimate"))
        .select("lang", "source", "estimate.*")
    )
