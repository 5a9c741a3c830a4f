"""Tests for cross-site line deduplication against exact counts, using synthetic data."""

from spatewatch.llm.line_dedup import (
    BoilerplateRule,
    find_cross_site_lines,
    drop_cross_site_lines,
    remove_cross_site_lines,
)
from tests.llm.corpora import make_documents, collect_sorted
from tests.support import get_physical_plan, collect_sorted_tuples

PAGES = [
    ("Share\nfirst\n\nShare", "a"),
    ("own footer\n  Share\r\n", "b"),
    ("Share", None),
    ("own footer\nown footer", "b"),
    ("own footer\nown footer", "b"),
    ("first\n\nown footer", "c"),
    ("", "d"),
    (None, "e"),
]


def test_removes_only_lines_that_reach_min_sites(spark, tight_limits):
    cleaned = remove_cross_site_lines(
        make_documents(spark, *zip(*PAGES)), rule=BoilerplateRule(3)
    )
    assert [
        (row.text, row.n_lines, row.n_removed) for row in collect_sorted(cleaned)
    ] == [
        ("first\n", 4, 2),
        ("own footer\n", 3, 1),
        ("", 1, 1),
        ("own footer\nown footer", 2, 0),
        ("own footer\nown footer", 2, 0),
        ("first\n\nown footer", 3, 0),
        ("", 0, 0),
        (None, 0, 0),
    ]
    assert "Python" not in get_physical_plan(cleaned)


def test_text_with_only_cross_site_lines_is_kept_on_one_site(spark):
    reprint = "A wire story\nin two lines"
    reprints = [(reprint, site) for site in ("a", "b", "c", "d", None)] * 2
    docs = make_documents(spark, *zip(*PAGES, *reprints))
    cleaned = drop_cross_site_lines(docs, rule=BoilerplateRule(3))
    assert cleaned.columns == docs.columns
    *pages, first, second = collect_sorted(cleaned)
    unchanged = [text for text, _ in PAGES[2:]]
    assert [row.text for row in pages] == ["first\n", "own footer\n", *unchanged]
    assert (
        (first.text, first.source)
        == (reprint, second.source)
        == (second.text, first.source)
    )


def test_handles_text_with_many_lines(spark):
    unique_lines = [f"line {n}" for n in range(40_000)]
    docs = make_documents(spark, ["\nShare\n".join(unique_lines), "Share"], ["a", "b"])
    result = collect_sorted(remove_cross_site_lines(docs, rule=BoilerplateRule(2)))
    assert result[0].text == "\n".join(unique_lines)


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    occurrences = spark.range(1, 701).selectExpr(
        "id AS line_hash", "explode(sequence(1000 * id + 1, 1000 * id + id)) AS site"
    )
    rule = BoilerplateRule(min_sites=300, sketch_bits=8)
    result = collect_sorted_tuples(
        find_cross_site_lines(occurrences.union(occurrences), rule)
    )
    assert [line for line, _, _ in result] == list(range(300, 701))
    assert result[0] == (300, 300, True)
    assert any(n_sites != line for line, n_sites, is_exact in result if not is_exact)
