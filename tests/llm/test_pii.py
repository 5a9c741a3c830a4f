"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
from dataclasses import replace

import pytest

from spatewatch.llm.pii.examples import generate_synthetic_examples
from spatewatch.llm.pii.model import UNREACHABLE_THRESHOLD, SpanModel, fit_span_model
from spatewatch.llm.pii.redaction import with_pii_redaction
from tests.llm import brute_force
from tests.llm.corpora import make_documents, collect_sorted
from tests.support import get_physical_plan

HEX = "0123456789abcdef" * 2 + "01234567"

REDACTIONS = {
    "\ufeff😀 ann@mail.example.com\ufeff!": "\ufeff😀 [EMAIL]\ufeff!",
    "Write to ann [at] example [dot] org soon": "Write to [EMAIL] soon",
    "Please call (202) 555-0143 today": "Please call [PHONE] today",
    "Login from 2001:db8::7334 failed": "Login from [IP] failed",
    "Her SSN is 000-12-3456.": "Her SSN is [NATIONAL_ID].",
    "IBAN DE00 1234 5678 0000 0000 00, thanks": "IBAN [IBAN], thanks",
    f'token = "{HEX}"': 'token = "[SECRET]"',
    "mistyped card 4111111111111112": "mistyped card [CARD]",
    "two 4111111111111111 4111111111111111 here": "two [CARD] [CARD] here",
    "overlap +4111111111111111@mail.example.com": "overlap [EMAIL]",
}
NON_PII_TEXTS = [
    f"Fixed in commit {HEX}",
    "Your order 202-555-0143 has shipped",
    "tracking number 4111111111111112",
    "It ran from 2023-04-05 at 10:15:30 under version 2.0.",
    "",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_uses_context_to_distinguish_pii_from_false_positives(spark, model):
    result = with_pii_redaction(
        make_documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), model
    )
    assert [row.redacted for row in collect_sorted(result)] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]
    assert "Python" not in get_physical_plan(result)


def test_high_precision_and_recall_on_unseen_examples(spark, model):
    unseen = generate_synthetic_examples(spark, 9000).subtract(
        generate_synthetic_examples(spark)
    )
    result = with_pii_redaction(
        unseen.withColumnRenamed("spans", "truth"), model
    ).collect()
    expected = {
        (row.text, span.start, span.end) for row in result for span in row.truth
    }
    predicted = {
        (row.text, span.start, span.end) for row in result for span in row.spans
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_strict_spans_match_brute_force_on_random_and_long_repetitive_texts(
    spark, model
):
    rng = random.Random(1)
    parts = [
        *"0125 .-@a_+(",
        "1.2.",
        "255",
        "256",
        "a@b.c",
        "+1 555 ",
        "4111111111111111",
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "7" * 5000,
        "1 " * 30_000,
        "a@" + "b." * 20_000,
        "1.2.3.4, " * 5000,
        texts[0],
    ]
    result = collect_sorted(with_pii_redaction(make_documents(spark, texts), model))
    strict_spans = [
        [(s.kind, s.start, s.end) for s in row.spans if s.strict] for row in result
    ]
    assert strict_spans == [brute_force.strict_pii_spans(text) for text in texts]


def test_fit_raises_on_too_few_examples(spark):
    with pytest.raises(ValueError, match="too few candidate spans"):
        fit_span_model(generate_synthetic_examples(spark, 1))


def test_save_and_load_preserve_trees_and_thresholds(spark, model, tmp_path):
    no_phone_model = replace(
        model, thresholds=model.thresholds | {"phone": UNREACHABLE_THRESHOLD}
    )
    no_phone_model.save(spark, str(tmp_path))
    loaded = SpanModel.load(spark, str(tmp_path))
    assert loaded.thresholds == no_phone_model.thresholds
    texts = [
        "Her SSN is 000-12-3456.",
        "Please call (202) 555-0143 today",
        *NON_PII_TEXTS,
    ]
    result = collect_sorted(with_pii_redaction(make_documents(spark, texts), loaded))
    assert [row.redacted for row in result] == ["Her SSN is [NATIONAL_ID].", *texts[1:]]
