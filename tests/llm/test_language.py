"""Tests for language identification, using synthetic languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatewatch.llm.language import (
    KernelSettings,
    LanguageModel,
    fit_language_model,
    filter_known_languages,
    compute_ngram_spectra,
    with_language,
)
from spatewatch.llm.weight_tables import save_weights
from tests.llm.corpora import SYLLABLES, make_documents, collect_sorted, generate_text
from tests.support import make_df

EXAMPLES_SCHEMA = "lang string, text string"
LABELLED_EXAMPLES = [
    (lang, generate_text(n, 3 + n, lang)) for lang in SYLLABLES for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "ka ki"), ("dd", None), ("dd", "123")]
    return fit_language_model(
        make_df(
            spark,
            LABELLED_EXAMPLES + LABELLED_EXAMPLES[:1] * 40 + invalid_rows,
            EXAMPLES_SCHEMA,
        )
    )


def test_spectrum_contains_distinct_ngrams_of_every_length():
    padded = " ab ab é "
    ngrams = {
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    }
    clean, noisy = compute_ngram_spectra([padded.encode(), "AB, 12 ab-É!".encode()], 3)
    assert len(clean) == len(ngrams)
    assert (clean == noisy).all()


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    texts = [generate_text("new", 6, lang) for lang in SYLLABLES]
    spectra = list(
        compute_ngram_spectra(
            [
                text.encode()
                for text in [example for _, example in LABELLED_EXAMPLES] + texts
            ],
            4,
        )
    )
    ngrams = np.unique(np.concatenate(spectra))
    indicators = np.array([np.isin(ngrams, spectrum) for spectrum in spectra])
    features = indicators / np.sqrt(indicators.sum(axis=1, keepdims=True))
    train = features[: len(LABELLED_EXAMPLES)]
    test = features[len(LABELLED_EXAMPLES) :]
    targets = np.array(
        [[label == lang for lang in SYLLABLES] for label, _ in LABELLED_EXAMPLES], float
    )
    dual = np.linalg.solve(
        train @ train.T + KernelSettings().ridge * np.eye(len(train)), targets
    )

    result = collect_sorted(with_language(make_documents(spark, texts), model))
    assert [row.lang_pred for row in result] == list(SYLLABLES)
    expected = (test @ train.T @ dual).max(axis=1).clip(0, 1)
    assert [row.score for row in result] == pytest.approx(expected)


def test_few_landmarks_cover_rare_language_regardless_of_partitioning(spark):
    majority_examples = [("aa", generate_text(n, 20)) for n in range(600)]
    examples = make_df(
        spark, majority_examples + LABELLED_EXAMPLES[20:25], EXAMPLES_SCHEMA
    )
    settings = KernelSettings(n_landmarks=16, training_texts=100)
    first = fit_language_model(examples, settings)
    second = fit_language_model(
        examples.orderBy(F.hash("text")).repartition(3), settings
    )
    np.testing.assert_allclose(first.weights, second.weights, atol=1e-9)
    texts = [generate_text("x", 30_000, "bb"), generate_text("y", 10)]
    assert [
        r.lang_pred
        for r in collect_sorted(with_language(make_documents(spark, texts), first))
    ] == [
        "bb",
        "aa",
    ]


def test_classifies_long_texts_with_large_character_sets(spark):
    def make_text(script, seed):
        letters = np.random.default_rng(seed).integers(300, size=120_000)
        return "".join(map(chr, 0x4E00 + 300 * script + letters))

    examples = [
        (lang, make_text(n, seed))
        for n, lang in enumerate(["aa", "bb"])
        for seed in range(3)
    ]
    fitted = fit_language_model(make_df(spark, examples, EXAMPLES_SCHEMA))
    first, second, unseen = fitted.predict(
        [make_text(n, 9).encode() for n in range(3)]
    ).to_pylist()
    assert (first["lang_pred"], second["lang_pred"]) == ("aa", "bb")
    assert min(first["score"], second["score"]) > 0.25
    assert unseen["score"] < 0.01


def test_load_rejects_model_with_incompatible_hashes(spark, model, tmp_path):
    metadata = {"languages": model.languages, "longest_ngram": model.longest_ngram}
    save_weights(spark, str(tmp_path), model.ngrams, model.weights, **metadata)
    with pytest.raises(ValueError, match="fit it again"):
        LanguageModel.load(spark, str(tmp_path))


def test_filters_out_texts_without_letters_or_in_unknown_script(spark, model):
    docs = make_documents(
        spark,
        [
            None,
            "",
            "12 34 ?!",
            "これは別の言語の文章です",
            generate_text("z", 25, "cc"),
        ],
    )
    result = collect_sorted(with_language(docs, model))
    assert [(row.lang_pred, row.score) for row in result[:3]] == [("und", 0)] * 3
    filtered = filter_known_languages(docs, model)
    assert (filtered.columns, [row.doc_id for row in collect_sorted(filtered)]) == (
        docs.columns,
        [4],
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(make_df(spark, [(None, "ka ki")], EXAMPLES_SCHEMA))
    docs = make_documents(spark, ["ka ki", "42"])
    assert [
        row.lang_pred for row in collect_sorted(with_language(docs, empty_model))
    ] == ["und", "und"]
    assert [
        row.doc_id for row in collect_sorted(filter_known_languages(docs, empty_model))
    ] == [0]


def test_load_returns_latest_saved_model_with_same_predictions(spark, model, tmp_path):
    texts = [generate_text("saved", 9, lang).encode() for lang in SYLLABLES]
    for fitted in (fit_language_model(make_df(spark, [], EXAMPLES_SCHEMA)), model):
        fitted.save(spark, str(tmp_path))
        assert LanguageModel.load(spark, str(tmp_path)).predict(
            texts
        ) == fitted.predict(texts)
