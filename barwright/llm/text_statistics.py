"""Per-row word, character, line and repetition counts using native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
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
from barwright.llm.documents import WORD_PATTERN, text_or_empty, bind_once

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and these counts over the full text, all 0 for null text.

    - ``n_words``, ``n_distinct_words``, and ``word_chars`` (code points in words);
    - ``n_symbols``, ``n_upper`` and ``n_non_letters``: characters in words that match
      ``SYMBOL_PATTERN``, are uppercase letters, and are not letters, respectively;
    - ``n_lines``: lines containing a word, and ``n_dup_lines``: those repeating an earlier line;
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    """
    texts = docs.select(
        struct(*passthrough_cols).alias("carried"), text_or_empty().alias("text")
    )
    tokenized = with_pushdown_barrier(
        words=regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        marks=regexp_replace("text", "[a-z ]+", ""),
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": _count_characters(SYMBOL_PATTERN),
        "n_upper": _count_characters(r"\p{Lu}"),
        "n_non_letters": _count_characters(r"[^\p{L}\s\p{M}]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return (
        texts.select("*", tokenized)
        .select(
            "carried",
            with_pushdown_barrier(counts=counts_struct, windows=_sorted_windows()),
        )
        .select(
            "carried", "counts", with_pushdown_barrier(starts=_repeated_window_starts())
        )
        .select("carried.*", "counts.*", _count_covered_words().alias("n_repeat_words"))
    )


def _count_characters(character_class: str) -> Column:
    """Count matches in ``marks``. The class must exclude spaces and lowercase ASCII letters."""
    return regexp_count("marks", lit(character_class))


def _sorted_windows() -> Column:
    """Return each window's words and start index, sorted so that duplicates are adjacent.

    Most texts have no repeated window. A cheap hash check detects this and returns an empty array.
    """

    def build_window(start: Column) -> Column:
        words = (col("words")[start + offset] for offset in range(REPEAT_WINDOW))
        return struct(concat_ws(" ", *words).alias("words"), start.alias("start"))

    hashes = _double_ngram_hashes(
        _double_ngram_hashes(_double_ngram_hashes(col("words"), 1), 2), 4
    )
    last_start = size("words") - REPEAT_WINDOW
    return (
        when(last_start < 1, array())
        .when(size(array_distinct(hashes)) == size("words"), array())
        .otherwise(sort_array(transform(sequence(lit(0), last_start), build_window)))
    )


def _double_ngram_hashes(ngrams: Column, length: int) -> Column:
    """Combine n-grams of ``length`` words, or their hashes, into hashes of n-grams twice as long."""

    def hash_pairs(values: Column) -> Column:
        return transform(
            values, lambda ngram, i: xxhash64(ngram, get(values, i + length))
        )

    return bind_once(ngrams, hash_pairs)


def _repeated_window_starts() -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        before, after = (get("windows", i + offset)["words"] for offset in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter("windows", is_duplicate)["start"])


def _count_covered_words() -> Column:
    """Count the words covered by repeated windows without double-counting overlaps."""
    word_counts = transform(
        "starts",
        lambda start, i: least(get("starts", i + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(word_counts, lit(0).cast("long"), lambda acc, count: acc + count)
