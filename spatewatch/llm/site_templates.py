"""Extract the main text of web pages by removing site templates.

Every block element is hashed together with its subtree. Spark counts how many pages contain each
hash, per host and per URL section, and recurring subtrees are removed. Elements that the markup
identifies as boilerplate are removed too, since reader comments and one-off ads never recur.
Pages are parsed once for counting and again for extraction, so the counts only shuffle hashes.
"""

from array import array
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from spatewatch.limits import broadcast_if_small
from spatewatch.llm.batches import make_text_udf
from spatewatch.llm.columns import (
    temp_column_name,
    to_utf8_bytes,
    with_derived_columns,
    with_lookup,
)
from spatewatch.llm.html_page import Element, Page
from spatewatch.storage.scratch import prepare_lookup_table, materialize

HASH_LIST_TYPE = pa.list_(pa.int64())
OUTLINE_TYPE = pa.struct(
    {"content": pa.int64(), "subtrees": HASH_LIST_TYPE, "unmarked": HASH_LIST_TYPE}
)
EXTRACTED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_template_subtrees": pa.int64()}
)

# Captures a URL's host; the scheme, user info and port are optional.
HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Captures the first directory of the path after the host.
SECTION_PATTERN = rf"(?>{HOST_PATTERN})[^/?#]*/+([^/?#]+)/"

# Templates on at least this fraction of a host's pages are joined to all its pages; rarer ones are
# joined only to the pages containing them. This affects performance, not the extracted text.
COMMON_SHARE = 0.01


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree outside the article must appear on at least ``min_pages`` of a host's pages. Articles
    may quote one another, so a subtree inside one must also appear on ``min_article_share`` of the
    pages in its host or URL section. A section needs at least ``min_section_pages`` pages, because
    a smaller directory may hold versions of a single article.
    """

    min_pages: int = 3
    min_article_share: float = 0.8
    min_section_pages: int = 10


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))


def extract_section(url: Column | str) -> Column:
    """Return the first directory of the URL's path, or an empty string if it has none."""
    return F.regexp_extract(url, SECTION_PATTERN, 2)


def with_main_text(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Add ``text`` and ``n_template_subtrees`` to rows with a ``url`` and ``html``.

    The text contains the remaining blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty if nothing remains or the HTML is null. A page
    without a host has no template. Duplicate rows are preserved. Section-level and rare templates
    are not counted where the markup already excludes them.
    """
    outlines = _build_page_outlines(pages)
    host_templates, section_templates = _find_templates(outlines, rule)
    # Common templates per host are bounded by its mean subtrees per page / COMMON_SHARE.
    is_common = F.col("share") >= COMMON_SHARE
    common_templates = host_templates.where(is_common).select(
        F.col("host").alias("key"), "subtree"
    )
    rare_templates = prepare_lookup_table(
        host_templates.where(~is_common), "rare-templates"
    )
    unmarked = outlines.select(
        "host", F.explode("unmarked").alias("subtree"), "section", "key"
    )
    page_templates = unmarked.join(
        rare_templates, ["host", "subtree"], "left_semi"
    ).unionByName(
        unmarked.join(section_templates, ["host", "subtree", "section"], "left_semi")
    )

    host_hashes_col = temp_column_name()
    page_hashes_col = temp_column_name()
    pages = _with_subtree_hashes(pages, page_hashes_col, _page_key(), page_templates)
    pages = _with_subtree_hashes(
        pages, host_hashes_col, extract_host("url"), common_templates
    )
    extract_udf = make_text_udf(
        _extract_main_texts, from_arrow_type(EXTRACTED_TEXT_TYPE).simpleString()
    )
    return with_derived_columns(
        pages,
        extract_udf("html", host_hashes_col, page_hashes_col),
        lambda result: {field: result[field] for field in EXTRACTED_TEXT_TYPE.names},
    ).drop(host_hashes_col, page_hashes_col)


def _page_key() -> Column:
    return F.unhex(
        F.md5(F.concat(F.unhex(F.md5(to_utf8_bytes("url"))), to_utf8_bytes("html")))
    )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Hash each page's ``subtrees``; ``unmarked`` lists those not excluded by its markup."""
    outline_udf = make_text_udf(
        _parse_outlines, from_arrow_type(OUTLINE_TYPE).simpleString()
    )
    outlines = pages.where(extract_host("url").isNotNull()).select(
        _page_key().alias("key"),
        extract_host("url").alias("host"),
        extract_section("url").alias("section"),
        outline_udf("html").alias("outline"),
    )
    return materialize(
        outlines.select("key", "host", "section", "outline.*"), "outlines"
    )


def _find_templates(
    outlines: DataFrame, rule: TemplateRule
) -> tuple[DataFrame, DataFrame]:
    """Return the template subtrees per ``host`` and the additional ones per ``section``.

    A host's pages are deduplicated by main text so that copies of an article are not mistaken for
    a template. The lowest bit of a hash indicates whether its subtree is inside the article.
    """
    is_outside_article = F.col("subtree") % 2 == 0
    is_frequent = F.col("share") >= rule.min_article_share
    by_host = _compute_subtree_frequencies(
        outlines, ["host"], rule.min_pages, rule.min_pages
    )
    by_host = materialize(
        by_host.where(is_outside_article | is_frequent), "host-templates"
    )
    by_section = _compute_subtree_frequencies(
        outlines, ["host", "section"], rule.min_pages, rule.min_section_pages
    )
    by_section = by_section.where(is_frequent).join(
        by_host, ["host", "subtree"], "left_anti"
    )
    return by_host, prepare_lookup_table(by_section, "section-templates")


def _compute_subtree_frequencies(
    outlines: DataFrame, group_cols: list[str], min_pages: int, min_total: int
) -> DataFrame:
    """Compute the fraction (``share``) of a group's pages containing each recurring ``subtree``."""
    distinct = outlines.groupBy(*group_cols, "content").agg(
        F.max("subtrees").alias("subtrees")
    )
    distinct = materialize(distinct, "distinct-outlines").where(F.size("subtrees") > 0)
    totals = distinct.groupBy(*group_cols).agg(F.count("*").alias("total"))
    return (
        distinct.select(*group_cols, F.explode("subtrees").alias("subtree"))
        .groupBy(*group_cols, "subtree")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
        .join(
            prepare_lookup_table(totals.where(F.col("total") >= min_total), "totals"),
            group_cols,
        )
        .select(
            *group_cols, "subtree", (F.col("n_pages") / F.col("total")).alias("share")
        )
    )


def _with_subtree_hashes(
    pages: DataFrame, output_col: str, join_key: Column, subtrees: DataFrame
) -> DataFrame:
    """Add an array column of the ``subtree`` hashes matching each page's ``join_key``."""
    hash_lists = subtrees.groupBy("key").agg(F.collect_set("subtree").alias("subtrees"))
    hash_lists = materialize(hash_lists, "template-lists")
    n_hashes = hash_lists.agg(F.sum(F.size("subtrees"))).first()[0] or 0
    return with_lookup(
        pages,
        join_key,
        broadcast_if_small(hash_lists, n_hashes),
        lambda row: {output_col: row["subtrees"]},
    )


def _hash_subtrees(page: Page, article: Element) -> dict[Element, int]:
    """Return the hash of each block with text, excluding the article and its ancestors."""
    article_elements = page.within({article})
    ancestors = set(article.lineage())
    return {
        element: element.digest & ~1 | (element in article_elements)
        for element in page.elements
        if element.block is element and element.contents and element not in ancestors
    }


def _parse_outlines(htmls: list[bytes]) -> pa.Array:
    outlines = []
    for html in htmls:
        page = Page(html.decode(errors="replace"))
        article, excluded = page.layout()
        content_hash = xxh3_64_intdigest(page.text(excluded).encode()) >> 1
        subtrees = _hash_subtrees(page, article)
        unmarked = {
            digest for element, digest in subtrees.items() if element not in excluded
        }
        outlines.append(
            (content_hash, sorted(set(subtrees.values())), sorted(unmarked))
        )
    return pa.array(outlines, OUTLINE_TYPE)


def _extract_main_texts(
    htmls: list[bytes], of_hosts: pa.Array, of_pages: pa.Array
) -> pa.Array:
    results = []
    to_hash_set = cache(lambda buffer: set(array("q", buffer)))
    for html, host_hashes, page_hashes in zip(htmls, of_hosts, of_pages.to_pylist()):
        page = Page(html.decode(errors="replace"))
        article, excluded = page.layout()
        host_templates = to_hash_set(
            host_hashes.values.to_numpy().tobytes() if host_hashes.is_valid else b""
        )
        page_templates, subtrees = set(page_hashes or ()), _hash_subtrees(page, article)
        recurring = {
            element
            for element, digest in subtrees.items()
            if digest in host_templates or digest in page_templates
        }
        results.append((page.text(page.within(recurring) | excluded), len(recurring)))
    return pa.array(results, EXTRACTED_TEXT_TYPE)
