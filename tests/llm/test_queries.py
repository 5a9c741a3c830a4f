"""Tests for the built-in reports on sample tables, edge-case rows and empty tables."""

import html
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

from spatewatch.llm import queries
from spatewatch.llm.__main__ import main
from spatewatch.llm.statements import get_report_sql
from tests.llm import brute_force
from tests.llm.corpora import run_sql, read_table_rows, write_corpus
from tests.support import assert_same_rows, auc, collect_sorted_tuples

EXPECTED_SCHEMAS = {
    queries.benchmark_overlap: """doc_id long, n_words long, n_hit long, n_items long,
        items_sha256 string, contaminated boolean""",
    queries.toxicity_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.quality_verdicts: """doc_id long, n_words long, word_chars long, n_symbols long,
        n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean,
        failed_rules string, host_failure_rate double, host_rejected boolean""",
    queries.texts_without_boilerplate: "doc_id long, text string, n_lines long, n_removed long",
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.page_texts: """page_id long, url string, text string, n_chars long,
        n_template_subtrees long""",
    queries.near_duplicate_groups: """doc_id long, fingerprint string, component_id long,
        is_representative boolean""",
    queries.repeated_passages: """doc_id long, n_bytes long, n_removed long, n_spans long,
        kept_sha256 string, n_passages long, n_passage_bytes long""",
    queries.packed_pieces: """doc_id long, start long, length long, ids_crc32 long,
        doc_tokens long, sequence_id long, offset long""",
    queries.personal_data_spans: """doc_id long, n_email long, n_ip long, n_card long,
        n_phone long, base_sha256 string, spans string""",
}


@pytest.fixture(params=["tiny_dir", "odd_corpus_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus(data_dir):
    """Return the document ids and texts as parallel tuples."""
    return tuple(zip(*read_table_rows(data_dir, "documents", "doc_id", "text")))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows_with_expected_schema(
    spark, empty_corpus_dir, query
):
    result = query(spark, empty_corpus_dir)
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    assert result.collect() == []


@pytest.mark.parametrize("name", ["benchmark_overlap", "texts_without_boilerplate"])
def test_report_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), run_sql(data_dir, get_report_sql(name))
    )


def test_quality_metrics_match_brute_force(spark, data_dir, corpus):
    expected = [
        (doc_id, *brute_force.text_metrics(text)) for doc_id, text in zip(*corpus)
    ]
    result = queries.quality_verdicts(spark, data_dir).collect()
    assert Counter(row[:6] for row in result) == Counter(expected)
    for row in result:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, corpus):
    rows = [(doc_id, brute_force.simhash(text)) for doc_id, text in zip(*corpus)]
    expected = Counter()
    for cluster in brute_force.near_duplicate_clusters(
        fingerprint for _, fingerprint in rows
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in rows
            if fingerprint in cluster
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", min_id) for doc_id, fingerprint in members
        )
    result = queries.near_duplicate_groups(spark, data_dir).collect()
    assert Counter(row[:3] for row in result) == expected


def test_repeated_passages_match_brute_force(spark, data_dir, corpus):
    expected = Counter()
    byte_results = brute_force.repeated_spans(corpus[1], 400)
    word_results = brute_force.repeated_word_spans(corpus[1], 51)
    for doc_id, (spans, kept_bytes), passages in zip(
        corpus[0], byte_results, word_results
    ):
        n_removed = sum(end - start for start, end in spans)
        stats = (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        expected[
            doc_id, *stats, len(passages), sum(end - start for start, end in passages)
        ] += 1
    assert (
        Counter(collect_sorted_tuples(queries.repeated_passages(spark, data_dir)))
        == expected
    )


def test_reports_passage_over_50_words_even_if_too_short_to_remove(spark, tmp_path):
    # The words are synthetic.
    over_50 = " ".join(f"a{n}" for n in range(51))
    exactly_50 = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"one {over_50} two",
        f"three {over_50}",
        f"four {exactly_50} five",
        f"six {exactly_50}",
    ]
    data_dir = write_corpus(tmp_path, {"documents": list(enumerate(texts))})
    result = queries.repeated_passages(spark, data_dir)
    assert collect_sorted_tuples(
        result, "doc_id", "n_removed", "n_passages", "n_passage_bytes"
    ) == [
        (0, 0, 1, len(over_50)),
        (1, 0, 1, len(over_50)),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_strict_pii_spans_match_brute_force(spark, data_dir, corpus):
    expected = Counter()
    for doc_id, text in zip(*corpus):
        spans = brute_force.strict_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in brute_force.STRICT_PATTERNS
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected[doc_id, *counts, sha256(serialized.encode()).hexdigest()] += 1
    result = queries.personal_data_spans(spark, data_dir).collect()
    assert Counter(row[:6] for row in result) == expected


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_classifiers_score_every_edge_case_row(spark, odd_corpus_dir, query):
    result = query(spark, odd_corpus_dir).collect()
    ids = read_table_rows(odd_corpus_dir, "documents", "doc_id")
    assert Counter(row[:1] for row in result) == Counter(ids)
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in result)


def test_detects_toxicity_in_held_out_documents(spark, small_dir):
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, small_dir).filter("held_out").collect()
    labelled = [(labels[row.doc_id], row) for row in result if row.doc_id in labels]
    assert (
        auc([label for label, _ in labelled], [row.score for _, row in labelled]) > 0.9
    )
    assert sum(label == row.predicted for label, row in labelled) / len(labelled) > 0.95


def test_identifies_languages_of_held_out_documents(spark, small_dir):
    languages = dict(read_table_rows(small_dir, "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, small_dir).filter("held_out").collect()
    assert (
        sum(languages[row.doc_id] == row.lang_pred for row in result) / len(result)
        > 0.98
    )


def test_page_texts_extracts_article_blocks(spark, small_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_table_rows(small_dir, "pages", "page_id", "html")
    expected = sorted(
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    )
    assert (
        collect_sorted_tuples(
            queries.page_texts(spark, small_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_cli_writes_one_row_per_edge_case_page(spark, odd_corpus_dir, tmp_path):
    main(["page_texts", "--data", odd_corpus_dir, "--output", str(tmp_path)])
    result = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "page_texts")), "page_id", "text"
    )
    assert [page_id for page_id, _ in result] == [None, 0, 0, 1, 2, 3, 4, 5, 7, 8]
    assert [result[0], *result[-2:]] == [(None, ""), (7, ""), (8, "x")]
