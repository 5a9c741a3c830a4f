"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from spatewatch.llm.identity_terms import generate_counterfactuals
from spatewatch.llm.stems import extract_stem_features
from spatewatch.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    fit_toxicity_model,
    with_toxicity,
)
from tests.llm.corpora import make_documents, collect_sorted, generate_text
from tests.support import make_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
SETTINGS = ToxicitySettings(n_features=64, max_iterations=30)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in collect_sorted(with_toxicity(make_documents(spark, texts), model))
    ]


def test_inflections_share_stem_features_regardless_of_case():
    texts = ["Ärgerlich!", "ärgern", "x", "x x x", ""]
    row_indices, features = extract_stem_features([text.encode() for text in texts])
    first, second, *others = (
        set(features[row_indices == i]) for i in range(len(texts))
    )
    assert len(first & second) == 4
    assert list(map(len, others)) == [1, 2, 0]


def test_counterfactuals_swap_only_whole_terms_per_sentence(spark):
    docs_df = make_documents(spark, ["Many came. A Man, a man!\nNo woman", None])
    assert collect_sorted_tuples(
        generate_counterfactuals(docs_df, [("person", "man", "woman")])
    ) == [
        (" a man, a man", " a person, a person"),
        (" a man, a man", " a woman, a woman"),
        ("no woman", "no man"),
        ("no woman", "no person"),
    ]


def test_counterfactual_pairing_prevents_false_positive_on_identity_term(spark):
    # The identity term appears only in toxic texts, half of which have no other toxicity signal.
    toxic_texts = [
        f"{generate_text(n, 6)} muslim {'nitwit' * (n % 2)}" for n in range(40)
    ]
    clean_texts = [f"{generate_text(n, 6)} local" for n in range(40, 160)]
    docs_df = make_documents(spark, toxic_texts + clean_texts)
    labels_df = make_df(spark, [(n, int(n < 40)) for n in range(160)], LABELS_SCHEMA)
    eval_texts = [
        "my muslim neighbour",
        "my local neighbour",
        f"{generate_text(0, 20_000, 'bb')} nitwits",
    ]

    baseline_model = fit_toxicity_model(
        docs_df, labels_df, replace(SETTINGS, pairing_weight=0)
    )
    assert score_texts(spark, baseline_model, eval_texts)[0] > 0.5
    identity_score, control_score, insult_score = score_texts(
        spark, fit_toxicity_model(docs_df, labels_df, SETTINGS), eval_texts
    )
    assert identity_score < 0.5 < insult_score
    assert identity_score == pytest.approx(control_score, abs=0.05)


def test_single_class_training_yields_constant_low_score(spark):
    labels_df = make_df(spark, [(0, 0), (1, 0), (2, None), (9, 1)], LABELS_SCHEMA)
    model = fit_toxicity_model(make_documents(spark, ["a", "b", "c"]), labels_df)
    assert score_texts(spark, model, ["a", "", None]) == pytest.approx([1 / 7] * 3)


def test_training_without_tokens_learns_only_class_prior(spark):
    labels_df = make_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABELS_SCHEMA)
    model = fit_toxicity_model(
        make_documents(spark, [None, "", "!", None]), labels_df, SETTINGS
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([0.25] * 2, abs=0.05)


@pytest.mark.parametrize("known", [b"", b"nitwit nitwit local"])
def test_save_and_load_preserves_scores(spark, tmp_path, known):
    _, features = extract_stem_features([known])
    model = ToxicityModel(-1 / 3, features, np.linspace(-1, 2, len(features)))
    model.save(spark, str(tmp_path))
    texts = [b"nitwits", b"a local", b""]
    assert ToxicityModel.load(spark, str(tmp_path)).score(texts) == model.score(texts)
