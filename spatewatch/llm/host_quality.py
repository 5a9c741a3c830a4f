"""Rule-based quality filtering for documents and their hosts.

If most of a host's documents fail the rules, even those that pass are unlikely to be worth
keeping. Raw failure rates could reject a host based on a single page, so each rate is shrunk
towards a beta prior fitted to all hosts by the method of moments (Kleinman, 1973).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.llm.batches import (
    WHITE_SPACE,
    Words,
    make_normalization_table,
    make_text_udf,
)
from spatewatch.llm.columns import with_derived_columns, with_lookup
from spatewatch.storage.scratch import prepare_lookup_table, materialize

NORMALIZATION_TABLE = make_normalization_table(WHITE_SPACE, lower_case=False)
SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Repetition is measured on word 8-grams, which take three prefix-doubling steps to build.
PREFIX_DOUBLING_STEPS = (1, 2, 4)

# Prior strength is at least that of a uniform prior, and stays finite when host rates are equal.
MIN_PRIOR_DOCS = 2.0
MAX_PRIOR_DOCS = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Rejection thresholds for documents and, via ``max_host_rate``, for hosts."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Return each rule's failure condition for a struct column of text metrics."""
        n_words = metrics["n_words"]
        n_lines = metrics["n_lines"]
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * n_words,
            "symbols": 100 * metrics["n_symbols"]
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * metrics["n_dup_lines"]
            > self.max_dup_line_percent * n_lines,
        }


def with_rule_failures(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text metric columns and ``failed_rules``, the names of the rules each text fails.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by 8-grams that occur more than once in the
    text. A null or empty text has zero for every metric and fails ``too_short``.
    """

    def derive_columns(metrics: Column) -> dict[str, Column]:
        failed_rules = [
            F.when(condition, name)
            for name, condition in rules.failures(metrics).items()
        ]
        metric_columns = {name: metrics[name] for name in METRIC_COLUMNS}
        return {
            **metric_columns,
            "failed_rules": F.array_compact(F.array(*failed_rules)),
        }

    return_type = ", ".join(f"{name} bigint" for name in (*METRIC_COLUMNS, "n_lines"))
    return with_derived_columns(
        docs_df,
        make_text_udf(_compute_text_metrics, return_type)("text"),
        derive_columns,
    )


def evaluate_hosts(
    metrics_df: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, ``failure_rate`` and ``rejected`` per non-null ``host``.

    The rate is the posterior mean. A host is rejected if it exceeds the threshold by more than
    one posterior standard deviation, so one or two pages are never enough to reject a host.
    """
    counts_df = metrics_df.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
    )
    counts_df = materialize(counts_df.where(F.col("host").isNotNull()), "hosts")
    alpha, beta = fit_beta_prior(counts_df)
    posterior_strength = F.col("n_docs") + alpha + beta
    failure_rate = (F.col("n_failed") + alpha) / posterior_strength
    stddev = F.sqrt(failure_rate * (1 - failure_rate) / (posterior_strength + 1))
    return counts_df.withColumns(
        {
            "failure_rate": failure_rate,
            "rejected": failure_rate - stddev > rules.max_host_rate,
        }
    )


def fit_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's alpha and beta from the overdispersion of host failure rates."""
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = counts_df.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_overdispersion = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    is_overdispersed = overdispersion > 1e-9 and max_overdispersion > 1e-9
    prior_strength = (
        max_overdispersion / overdispersion - 1 if is_overdispersed else MAX_PRIOR_DOCS
    )
    prior_strength = min(max(prior_strength, MIN_PRIOR_DOCS), MAX_PRIOR_DOCS)
    return mean * prior_strength, (1 - mean) * prior_strength


def with_quality_flags(
    docs_df: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add the ``with_rule_failures`` columns, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    ``kept`` is true if a document passes every rule and its host is not rejected. With a null
    host, the rate is null and only the document rules apply. Duplicate rows are all counted. The
    rows and their metrics are materialized once; ``keep_text=False`` drops ``text`` from both
    that table and the result.
    """
    metrics_df = with_rule_failures(docs_df, rules)
    metrics_df = materialize(
        metrics_df if keep_text else metrics_df.drop("text"), "measured"
    )
    host_stats_df = evaluate_hosts(metrics_df, host_col, rules).withColumnRenamed(
        "host", "key"
    )

    def derive_columns(host_stats: Column) -> dict[str, Column]:
        is_rejected = F.coalesce(host_stats["rejected"], F.lit(False))
        return {
            "host_failure_rate": host_stats["failure_rate"],
            "host_rejected": is_rejected,
            "kept": (F.size("failed_rules") == 0) & ~is_rejected,
        }

    return with_lookup(
        metrics_df,
        F.col(host_col),
        prepare_lookup_table(host_stats_df, "verdicts"),
        derive_columns,
    )


def _compute_text_metrics(texts: list[bytes]) -> pa.Array:
    words = Words.of(texts, NORMALIZATION_TABLE)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    ignored_bytes = WHITE_SPACE + UTF8_CONTINUATIONS
    metrics = {
        "n_words": words.counts(),
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": [len(lines) for lines in lines_per_text],
    }
    columns = [pa.array(values, pa.int64()) for values in metrics.values()]
    return pa.StructArray.from_arrays(columns, list(metrics))


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated 8-grams in each text.

    Prefix doubling assigns exact labels to 1-, 2-, 4- and 8-grams, tracking only those that repeat.
    """
    text_ids = words.owners()
    n_words = len(text_ids)
    labels = np.full(n_words + PREFIX_DOUBLING_STEPS[-1], -1)
    positions = _label_repeated_keys(
        labels, np.arange(n_words), text_ids * n_words + words.numbered()[0]
    )
    for step in PREFIX_DOUBLING_STEPS:
        positions = positions[labels[positions + step] >= 0]
        positions = positions[text_ids[positions + step] == text_ids[positions]]
        positions = _label_repeated_keys(
            labels, positions, labels[positions] * n_words + labels[positions + step]
        )
    is_covered = np.zeros(n_words, bool)
    for offset in range(2 * PREFIX_DOUBLING_STEPS[-1]):
        is_covered[positions + offset] = True
    return np.bincount(text_ids[is_covered], minlength=len(words.counts()))


def _label_repeated_keys(
    labels: np.ndarray, positions: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Label and return the positions with repeated keys, setting other labels to -1 in place."""
    codes = pd.factorize(keys)[0]
    is_repeated = np.bincount(codes)[codes] > 1
    labels.fill(-1)
    labels[positions[is_repeated]] = codes[is_repeated]
    return positions[is_repeated]
