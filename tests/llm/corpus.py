"""Synthetic test corpora, with text generated from random syllables of invented languages."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "north": "kra stor vik ulf bjø heim sk tor gard ny ek".split(),
    "south": "la mi co ra ña lle que os ia be tu".split(),
    "east": "до ре ми фа соль ля си ка ну вы".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row group root fingerprint component_id score kept distance x size target taken slot "
    "lines words places blob path rules spans ids label count turn n_words carried first anchor "
    "lang_pred removed_lines row_no epoch block terms _other_key a.b"
).split()


def generate_text(
    seed: object, num_words: int, lang: str = "north", per_line: int = 12
) -> str:
    rng = Random(repr(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    lines = (words[start : start + per_line] for start in range(0, num_words, per_line))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def make_doc(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "north",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return {"doc_id": doc_id, "text": text, **defaults, **overrides}


def make_corpus(spark: SparkSession, docs: Iterable[dict]) -> DataFrame:
    return make_dataframe(spark, DOCUMENTS_SCHEMA, docs)


def make_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_corpus(
        spark, (make_doc(doc_id, text) for doc_id, text in enumerate(texts))
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
