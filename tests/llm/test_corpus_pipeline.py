"""Tests for the pipeline from raw documents to packed sequences. Edge-case data is synthetic."""

from collections import Counter

import corpus_pipeline
from spatewatch.llm.tables import read_table
from spatewatch.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents,
    collect_sorted,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples


def stage_outputs(spark, data_dir):
    """Return the input rows, the rows after each stage before packing, and the packed pieces."""
    docs = with_extra_columns(read_table(spark, data_dir, "documents"))
    input_dtypes = docs.dtypes
    outputs = [collect_sorted_tuples(docs, "doc_id", "text", "source")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        outputs.append(collect_sorted_tuples(docs, "doc_id", "text", "source"))
    assert docs.filter("n_chars <> length(text)").isEmpty()
    return *outputs, corpus_pipeline.pack(spark, docs, data_dir)


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    raw, lang_filtered, trimmed, deduped, clean, pieces = stage_outputs(spark, tiny_dir)
    assert set(lang_filtered) <= set(raw) and len(lang_filtered) > 0.98 * len(raw)

    ids, texts, sources = zip(*lang_filtered)
    expected = zip(
        ids, brute_force.remove_cross_site_lines(texts, sources, 10), sources
    )
    expected = dict(zip(lang_filtered, expected))
    emptied = {before for before, after in expected.items() if not after[1].strip()}
    remaining = [after for before, after in expected.items() if before not in emptied]
    assert lang_filtered != remaining == [row for row in trimmed if row not in emptied]
    assert {row[1] for row in emptied} == {row[1] for row in trimmed if row in emptied}

    fingerprints = {row: brute_force.simhash(row[1]) for row in trimmed}
    clusters = brute_force.near_duplicate_clusters(fingerprints.values())
    representatives = [
        min(row for row in trimmed if fingerprints[row] in cluster)
        for cluster in clusters
    ]
    assert trimmed != deduped == sorted(representatives)

    def count_hits(rows):
        items = read_table_rows(tiny_dir, "benchmark", "item_id", "text")
        return [
            n_hit
            for _, n_hit, _ in brute_force.benchmark_matches(
                [r[1] for r in rows], items
            )
        ]

    assert any(count_hits(deduped)) and not any(count_hits(clean))
    assert {
        row for row, n_hit in zip(deduped, count_hits(deduped)) if not n_hit
    } <= set(clean)
    assert collect_sorted_tuples(pieces.filter("start = 0"), "doc_id") == [
        row[:1] for row in clean
    ]


def test_pipeline_handles_edge_case_rows(spark, odd_corpus_dir):
    *_, clean, pieces = stage_outputs(spark, odd_corpus_dir)
    id_counts = Counter(doc_id for doc_id, _, _ in clean)
    assert id_counts - Counter([75]) == Counter([*range(60), 2, 74, 76, None])
    texts = {doc_id: text for doc_id, text, _ in clean}
    assert texts[0] == generate_text(0, 60)
    assert texts[74] == f"{generate_text('long', 30_000)}  {generate_text('tail', 20)}"
    assert (
        Counter(row.doc_id for row in pieces.filter("start = 0").collect()) == id_counts
    )


def test_keeps_one_copy_of_text_duplicated_across_sites(spark):
    texts = [generate_text("reprinted", 80)] * 24 + [
        f"{generate_text(n, 40)}\nShare this" for n in range(12)
    ]
    docs = make_documents(spark, texts, [f"site{n % 12}" for n in range(36)])
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, ""), "stage")
    assert [row.text for row in collect_sorted(docs)] == [
        texts[0],
        *(generate_text(n, 40) for n in range(12)),
    ]


def test_empty_corpus_produces_no_pieces(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
