"""Tests for quality rules and host-level filtering. All texts and hosts are synthetic."""

import random

import numpy as np
import pytest

from spatewatch.llm.host_quality import (
    METRIC_COLUMNS,
    fit_beta_prior,
    with_quality_flags,
    with_rule_failures,
)
from tests.llm import brute_force
from tests.llm.corpora import make_documents, collect_sorted, generate_text
from tests.support import make_df


def test_metrics_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "é\u00a0#\t", "A\n", "a\n\x0b\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(60)] + [
        None,
        "",
    ]
    result = collect_sorted(
        with_rule_failures(make_documents(spark, texts).coalesce(1))
    )
    metrics = [tuple(row[name] for name in METRIC_COLUMNS) for row in result]
    assert metrics == [brute_force.text_metrics(text) for text in texts]


def test_reports_failed_rules_by_name(spark):
    good = generate_text(1, 40)
    texts = [good, "short", f"{good} {good}", f"{good} #####", f"{good}\nx\nx\nx\nx"]
    result = collect_sorted(with_rule_failures(make_documents(spark, texts)))
    expected = [[], ["too_short"], ["repetitive"], ["symbols"], ["repeated_lines"]]
    assert [row.failed_rules for row in result] == expected


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    prior = fit_beta_prior(make_df(spark, counts, "n_docs bigint, n_failed bigint"))
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_rejects_low_quality_host_but_shrinks_small_host_toward_prior(
    spark, tight_limits
):
    n_good_and_bad = {"spam": (4, 36), "tiny": (1, 2), None: (1, 30)}
    n_good_and_bad |= {f"fine{n}": (18, 2) for n in range(8)}
    rows = [
        (text, host)
        for host, (n_good, n_bad) in n_good_and_bad.items()
        for text in [generate_text(host or "", 30)] * n_good + ["junk"] * n_bad
    ]
    result = collect_sorted(with_quality_flags(make_documents(spark, *zip(*rows))))
    assert len(result) == len(rows)
    assert {row.source for row in result if row.kept} == set(n_good_and_bad) - {"spam"}
    rates = {row.source: row.host_failure_rate for row in result}
    assert 0.1 < rates["fine0"] < rates["tiny"] < 2 / 3 < rates["spam"] < 0.9
    assert rates[None] is None
