"""Line-level deduplication: remove runs of lines seen earlier in the corpus, using winnowing.

A run is long if it has at least ``min_lines`` lines or ``min_words`` words, and a window is a long
run of at most ``min_lines`` lines. The minimum line hash of each window is a fingerprint, so two
copies of a long run always share one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).

Each fingerprint is joined only to its first occurrence, and the match is extended in both
directions using the neighbouring hashes stored with it. Matches of adjacent fingerprints combine to
cover the whole run. A common line may first occur in a different context, so a second join matches
each uncovered window to its own first occurrence. The result is exact and never enumerates pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barwright.functions.evaluation import with_pushdown_barrier
from barwright.llm.documents import (
    WORD_PATTERN,
    document_key,
    join_by_document_key,
    bind_once,
)
from barwright.operators.salting import SaltedJoiner
from barwright.sources.workspace import Workspace

MIN_LINES = 3
MIN_WORDS = 50


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate lines and return ``(doc_id, text, removed_lines)`` for each input row.

    A line is removed if it is part of a long run that also starts at an earlier position, in the
    same document or one with a smaller id. Null ids sort last, and a hash of the text breaks ties.
    Rows with the same id and text are treated as one document and get the same result.

    Lines are split on line feeds, numbered from 0 and compared by a 64-bit hash of their words.
    Blank lines are ignored when matching and are removed only between two removed lines. Null and
    empty texts are unchanged, and a fully duplicated text becomes empty. Texts are never truncated,
    other columns are ignored, and empty input returns an empty result.
    """
    return _rewrite_documents(docs, _LineRunExpressions(min_lines, min_words)).select(
        "row.doc_id", "result.*"
    )


def remove_duplicate_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``dedup_lines``."""
    rewritten = _rewrite_documents(docs, _LineRunExpressions(min_lines, min_words))
    row = col("row").withField("text", col("result.text"))
    return rewritten.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _LineRunExpressions:
    """Builder for column expressions over the runs that contain a line.

    The expressions read the ``hashes`` and ``words`` arrays, which are centred on the current line
    and cover ``reach`` lines on either side, padded with nulls at the document boundaries.
    """

    min_lines: int
    min_words: int

    @property
    def reach(self) -> int:
        return self.min_lines - 1

    @property
    def offsets(self) -> range:
        return range(-self.reach, self.reach + 1)

    def at(self, array_col: str, offset: int) -> Column:
        return col(array_col)[self.reach + offset]

    def stretch(self, direction: int, predicate: Callable[[int], Column]) -> Column:
        """Count consecutive neighbours in ``direction`` whose offset satisfies ``predicate``."""
        steps = lit(self.reach)
        for step in range(self.reach, 0, -1):
            steps = when(predicate(direction * step), steps).otherwise(step - 1)
        return steps

    def within(self, array_col: str, before: Column, after: Column) -> list[Column]:
        """Return the array's values, zeroing those at offsets outside ``[-before, after]``."""
        return [
            when(
                lit(offset).between(-before, after), self.at(array_col, offset)
            ).otherwise(0)
            for offset in self.offsets
        ]

    def is_long(self, before: Column, after: Column) -> Column:
        n_words = sum(self.within("words", before, after))
        return (before + after + 1 >= self.min_lines) | (n_words >= self.min_words)


def _rewrite_documents(docs: DataFrame, exprs: _LineRunExpressions) -> DataFrame:
    """Return each ``row`` with its ``result``. Only texts with lines to remove are split again."""
    if exprs.min_lines < 1:
        raise ValueError(f"A run needs at least one line: {exprs.min_lines}")
    text = col("row.text")
    result = when(isnull("places"), _result_struct(text, array())).otherwise(
        bind_once(split(text, "\n"), _remove_lines_at_positions)
    )
    joined = join_by_document_key(
        docs, ["text"], _find_duplicate_positions(docs, exprs), "left"
    )
    return joined.select("row", result.alias("result"))


def _remove_lines_at_positions(lines: Column) -> Column:
    """Remove the non-blank lines indexed by ``places`` and blank lines between consecutive ones."""
    line_numbers = sequence(lit(0), size(lines) - 1)

    def get_removed_line_numbers(non_blank: Column) -> Column:
        def expand_to_line_range(pos: Column, index: Column) -> Column:
            is_next_removed = get("places", index + 1) == pos + 1
            last = when(is_next_removed, non_blank[pos + 1] - 1).otherwise(
                non_blank[pos]
            )
            return sequence(non_blank[pos], last)

        return flatten(transform("places", expand_to_line_range))

    def drop_lines(removed: Column) -> Column:
        remaining = transform(array_except(line_numbers, removed), lambda i: lines[i])
        return _result_struct(array_join(remaining, "\n"), removed)

    non_blank = F.filter(line_numbers, lambda i: lines[i].rlike(WORD_PATTERN))
    return bind_once(bind_once(non_blank, get_removed_line_numbers), drop_lines)


def _result_struct(text: Column, removed_lines: Column) -> Column:
    return struct(text.alias("text"), removed_lines.alias("removed_lines"))


def _find_duplicate_positions(docs: DataFrame, exprs: _LineRunExpressions) -> DataFrame:
    """Return ``(key, places)``: sorted indices of duplicates among a document's non-blank lines."""
    workspace = Workspace(docs.sparkSession, "line_dedup")
    fingerprints = workspace.store(_winnow_fingerprints(docs, exprs), "fingerprints")
    matches = workspace.store(_find_anchor_matches(fingerprints, exprs), "matches")
    workspace.remove("fingerprints")
    matches = matches.unionByName(
        _find_anchor_matches(_find_uncovered_windows(matches, exprs), exprs)
    )
    duplicates = (
        matches.filter(exprs.is_long(col("back"), col("ahead")))
        .selectExpr("key", "explode(sequence(place - back, place + ahead)) AS place")
        .groupBy("key")
        .agg(sort_array(collect_set("place")).alias("places"))
    )
    duplicates = workspace.store(duplicates, "repeated")
    workspace.remove("matches")
    return duplicates


def _winnow_fingerprints(docs: DataFrame, exprs: _LineRunExpressions) -> DataFrame:
    """Select the lines whose hash is the rightmost minimum of at least one window.

    ``rules_back`` and ``rules_ahead`` count the lines on each side over which it is that minimum.
    """

    def summarize_line(words: Column) -> Column:
        return struct(xxhash64(words).alias("hash"), size(words).alias("words"))

    def with_neighbours(_: Column, pos: Column) -> Column:
        context = [get("lines", pos + offset) for offset in exprs.offsets]
        return struct(
            pos.alias("place"),
            array(*(line["hash"] for line in context)).alias("hashes"),
            array(*(line["words"] for line in context)).alias("words"),
        )

    tokenized = transform(
        split("text", "\n"), lambda line: regexp_extract_all(line, lit(WORD_PATTERN), 0)
    )
    lines = F.filter(
        transform(tokenized, summarize_line), lambda line: line["words"] > 0
    )
    line_hash = exprs.at("hashes", 0)
    return (
        docs.select(with_pushdown_barrier(key=document_key("text"), lines=lines))
        .select("key", inline(transform("lines", with_neighbours)))
        .withColumns(
            {
                "rules_back": exprs.stretch(
                    -1, lambda i: exprs.at("hashes", i) >= line_hash
                ),
                "rules_ahead": exprs.stretch(
                    1, lambda i: exprs.at("hashes", i) > line_hash
                ),
                "anchor": line_hash,
            }
        )
        .filter(exprs.is_long(col("rules_back"), col("rules_ahead")))
    )


def _find_anchor_matches(positions: DataFrame, exprs: _LineRunExpressions) -> DataFrame:
    """Join each repeated ``anchor`` to its first occurrence and extend ``back`` and ``ahead``."""
    first = F.min(struct("key", "place", "hashes")).alias("first")
    first_occurrences = positions.groupBy("anchor").agg(
        first, count("*").alias("copies")
    )

    def hashes_match(offset: int) -> Column:
        return exprs.at("hashes", offset) == exprs.at("first.hashes", offset)

    return (
        SaltedJoiner(positions, ["anchor"], ["key", "place"])
        .join(first_occurrences.filter("copies > 1"))
        .filter(expr("key != first.key OR place != first.place") & hashes_match(0))
        .withColumns(
            {
                "back": exprs.stretch(-1, hashes_match),
                "ahead": exprs.stretch(1, hashes_match),
            }
        )
        .drop("first", "copies")
    )


def _find_uncovered_windows(
    matches: DataFrame, exprs: _LineRunExpressions
) -> DataFrame:
    """Return a position for each window that its fingerprint's match does not cover.

    The new ``anchor`` is a hash of all lines in the window.
    """
    window_bounds = [
        struct(lit(before).alias("before"), lit(after).alias("after"))
        for before in range(exprs.min_lines)
        for after in range(exprs.min_lines - before)
    ]
    before, after = col("before"), col("after")
    return (
        matches.select("*", inline(array(*window_bounds)))
        .filter(
            "before <= rules_back AND after <= rules_ahead AND (before > back OR after > ahead)"
        )
        .filter(exprs.is_long(before, after))
        .withColumn("anchor", xxhash64(*exprs.within("hashes", before, after)))
        .drop("before", "after", "back", "ahead")
    )
