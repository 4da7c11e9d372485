"""Tests for language identification, using synthetic languages."""

import numpy as np
import pytest

from barwright.llm import language
from barwright.llm.language import (
    fit_language_model,
    identify_languages,
    iter_subword_blocks,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_corpus,
    make_doc,
    collect_in_id_order,
    make_corpus_from_texts,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled(spark):
    labels = ["north"] * 600 + ["south"] * 60 + ["east"] * 30
    return make_corpus(
        spark,
        (
            make_doc(n, generate_text(n, 80, lang), lang=lang)
            for n, lang in enumerate(labels)
        ),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_documents=150)


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    expected_langs = [lang for lang in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(("unseen", n), 3 + n % 30, lang)
        for n, lang in enumerate(expected_langs)
    ]
    predictions = identify_languages(make_corpus_from_texts(spark, texts), model)
    assert collect_in_id_order(predictions, "lang_pred") == expected_langs
    assert (
        predictions.filter("rejected").count() <= 3
        and predictions.filter("score > 1").isEmpty()
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    text = generate_text(1, 3000, "south") + "\n" + generate_text(2, 30_000, "north")
    assert model.predict([text])[0][0] == "north"


def test_unknown_language_is_rejected_and_non_alphabetic_text_is_undetermined(model):
    greek_pred, digits_pred = model.predict(
        ["αυτό είναι ένα άγνωστο κείμενο", "12 + 3 = 15 ½ €"]
    )
    assert greek_pred[0] in SYLLABLES and greek_pred[2]
    assert digits_pred == ("und", 0.0, True)


def test_scores_are_calibrated_for_indistinguishable_labels(spark):
    docs = make_corpus(
        spark, (make_doc(n, generate_text(n, 80), lang="ab"[n % 2]) for n in range(300))
    )
    predictions = fit_language_model(docs).predict(
        [generate_text(-n, 40) for n in range(1, 50)]
    )
    assert np.mean([score for _, score, _ in predictions]) < 0.6
    assert np.mean([rejected for *_, rejected in predictions]) > 0.9


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(7), max_documents=150)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_block_boundaries_do_not_drop_or_duplicate_subwords(monkeypatch):
    def extract_subwords(text):
        return sorted(np.concatenate([*iter_subword_blocks(text)]))

    expected = extract_subwords(generate_text(1, 50))
    assert len(extract_subwords("Ab,")) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    monkeypatch.setattr(language, "BLOCK_CHARS", 7)
    assert extract_subwords(generate_text(1, 50)) == expected
