"""Tests for the corpus queries and pipeline, run against the sample tables."""

import re
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barwright.llm import queries
from tests.llm import plain


@pytest.fixture(scope="module")
def table(sample_market):
    """Return a function that reads a sample table column into a dict keyed by ID."""

    def read_column(table_name, column_name):
        arrow_table = pq.read_table(f"{sample_market}/{table_name}.parquet")
        return dict(
            sorted(
                zip(
                    arrow_table[0].to_pylist(),
                    arrow_table[column_name].to_pylist(),
                    strict=True,
                )
            )
        )

    return read_column


@pytest.fixture(scope="module")
def texts(table):
    return table("documents", "text")


@pytest.fixture
def per_document(spark, sample_market, texts):
    """Return a function that runs a query and asserts that it produces one row per document."""

    def run_query(query):
        rows = query(spark, sample_market).orderBy("doc_id").collect()
        assert [row.doc_id for row in rows] == list(texts)
        return rows

    return run_query


def digest(text):
    return sha256(text.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_language_accuracy_on_held_out_documents(per_document, table):
    rows = per_document(queries.document_languages)
    labels = table("documents", "lang")
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality_accuracy_on_held_out_documents(per_document, table):
    rows = per_document(queries.quality_scores)
    labels = table("labels", "quality")
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_simhash_fingerprints_and_groups_match_reference(per_document, texts):
    rows = per_document(queries.simhash_groups)
    assert all(
        row.fingerprint == f"{plain.fingerprint(texts[row[0]]):016x}"
        for row in rows[::10]
    )
    components = plain.components(
        {row.doc_id: int(row.fingerprint, 16) for row in rows}, 2
    )
    assert {row.doc_id: row.component_id for row in rows} == components
    assert len(set(components.values())) < len(rows)


def test_line_deduplication_matches_reference(per_document, texts):
    expected = plain.reference_dedup_lines(list(texts.values()), 3, 50)
    assert [row.text for row in per_document(queries.deduplicated_lines)] == expected


def test_unsupervised_quality_rules_agree_with_labels(per_document, texts, table):
    rows = per_document(queries.quality_verdicts)
    labels = table("labels", "quality")
    assert [row[1:6] for row in rows] == [
        plain.statistics(text) for text in texts.values()
    ]
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_source_mixture_upsamples_to_150_percent_of_word_count(per_document, texts):
    rows = per_document(queries.source_mixture)
    assert [row.size for row in rows] == [
        len(plain.words(text)) for text in texts.values()
    ]
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(r.size for r in rows), abs=10
    )


@pytest.mark.parametrize(
    ("query", "base_spans"),
    [
        (queries.secret_findings, plain.base_secrets),
        (queries.personal_data_findings, plain.base_personal_data),
    ],
)
def test_findings_include_reference_spans(per_document, texts, query, base_spans):
    rows = per_document(query)
    assert any(row.spans for row in rows)
    for row in rows:
        spans = base_spans(texts[row.doc_id])
        assert row.base_sha256 == digest(listed(spans))
        assert all(listed([span]) in row.spans.split(",") for span in spans)
        assert sum(row[name] for name in row.asDict() if name.startswith("n_")) == len(
            spans
        )


def test_token_digests_match_tiktoken(per_document, texts):
    encoding = plain.load_tiktoken_encoding()
    for row in per_document(queries.token_digests):
        token_ids = encoding.encode_ordinary(texts[row.doc_id])
        assert row[1:] == (
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(texts[row.doc_id]),
        )


def test_nearest_neighbour_recall_and_scores(spark, sample_market, table):
    vectors = table("embeddings", "embedding")
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    exact_scores = {
        (q, neighbour_id): score
        for q in query_ids
        for neighbour_id, score in plain.find_exact_neighbours(vectors, q, 5)
    }
    rows = queries.nearest_embeddings(spark, sample_market).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in exact_scores]
    assert len(rows) == len(exact_scores) and len(hits) >= 0.9 * len(exact_scores)
    assert all(
        row.score == pytest.approx(exact_scores[row[0], row.vec_id], abs=1e-14)
        for row in hits
    )


def test_pipeline_tokenizes_filtered_deduplicated_mixture(
    spark, sample_market, texts, table
):
    rows = corpus_pipeline.run(spark, sample_market).collect()
    output_ids = {row.doc_id for row in rows}
    low_quality_ids = {
        doc_id for doc_id, quality in table("labels", "quality").items() if quality == 0
    }
    assert (
        len(rows) > len(output_ids) > len(texts) / 2
        and len(output_ids & low_quality_ids) <= 1
    )
    assert len({texts[doc_id] for doc_id in output_ids}) == len(output_ids)
    encoding = plain.load_tiktoken_encoding()
    for row in rows:
        assert set(encoding.decode(row.ids).split("\n")) <= set(
            texts[row.doc_id].split("\n")
        )


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.quality_verdicts, queries.source_mixture],
)
def test_native_operator_plans_have_no_python_execution_or_cross_joins(
    spark, sample_market, capsys, monkeypatch, query
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    query(spark, sample_market).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_shuffles_text_exactly_once(spark, sample_market, capsys, name, stage):
    docs_df = spark.read.parquet(f"{sample_market}/documents.parquet")
    stage(spark, docs_df, sample_market).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            bool(re.search("(row|text|first)#", columns)) for columns in exchange_inputs
        )
        == 1
    )
