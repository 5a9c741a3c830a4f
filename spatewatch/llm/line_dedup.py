"""Removing lines that many different sites share, with built-in functions only.

How often a line occurs says little, since one site may repeat its own a million times; on how
many sites it occurs tells boilerplate. Each task folds the sites of a line into a HyperLogLog
sketch and the sketches merge by aggregation, so even the commonest line costs one small row per
task. Only lines whose estimate lies near the threshold are then counted exactly.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatewatch.llm.columns import (
    temp_column_name,
    let,
    prepare_hash_join_side,
    text_key,
    with_lookup,
)
from spatewatch.storage.scratch import prepare_lookup_table, materialize

LINE_PADDING = " \t\r\v\f"


@dataclass(frozen=True)
class BoilerplateRule:
    """A line on ``min_sites`` sites or more is boilerplate.

    Sketches have ``2 ** sketch_bits`` registers. An estimate is trusted only if it lies more
    than ``standard_errors`` away from the threshold.
    """

    min_sites: int = 10
    sketch_bits: int = 12
    standard_errors: float = 6.0

    def doubtful_range(self) -> tuple[int, int]:
        """The lowest and highest estimate that call for an exact count."""
        error = 1.04 / math.sqrt(2**self.sketch_bits)
        margin = math.ceil(self.min_sites * self.standard_errors * error)
        return self.min_sites - margin, self.min_sites + margin


def remove_cross_site_lines(
    docs: DataFrame, site: str = "source", rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove every occurrence of the boilerplate from ``text``; add ``n_lines``, ``n_removed``.

    Lines end at ``\\n`` and are compared by a 64-bit hash, without white space at their ends.
    Blank lines always stay. A text of nothing but boilerplate becomes empty; a null text stays
    null and, like an empty one, has no lines. Documents without a site count as one site
    together. Repeated rows add no site, and each keeps its row.
    """

    def derive(removal: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(removal["positions"]),
            "n_lines": F.when(F.col("text") != "", F.size(_split_lines()))
            .otherwise(0)
            .cast("bigint"),
            "n_removed": F.coalesce(F.array_size(removal["positions"]), F.lit(0)).cast(
                "bigint"
            ),
        }

    return with_lookup(
        docs, text_key(), _find_lines_to_remove(docs, site, rule), derive
    )


def drop_cross_site_lines(
    docs: DataFrame, site: str = "source", rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove the same lines but add no column, and never lose a text from the corpus as a whole.

    A text that this would leave blank may be an article that many sites reprint. It stays as it
    is on one of its sites, chosen by a hash of the name, and its rows on other sites are dropped.
    Texts without boilerplate stay untouched, null and empty ones among them.
    """
    touched = temp_column_name()

    def derive(removal: Column) -> dict[str, Column]:
        at_home = removal["home_site"] == F.xxhash64(site)
        text = let(
            _remove_lines(removal["positions"]),
            lambda rest: F.when(rest.rlike(r"\S"), rest).when(at_home, F.col("text")),
        )
        found = removal.isNotNull()
        return {"text": F.when(found, text).otherwise(F.col("text")), touched: found}

    cleaned = with_lookup(
        docs, text_key(), _find_lines_to_remove(docs, site, rule), derive
    )
    return cleaned.filter(~F.col(touched) | F.col("text").isNotNull()).drop(touched)


def extract_line_occurrences(docs: DataFrame, site: str) -> DataFrame:
    """One narrow row per line with content: ``key``, ``site``, ``position`` and ``line_hash``."""
    texts = docs.select(text_key().alias("key"), F.xxhash64(site).alias("site"), "text")
    lines = texts.select(
        "key", "site", F.posexplode(_split_lines()).alias("position", "line")
    )
    content = F.btrim("line", F.lit(LINE_PADDING))
    return (
        lines.filter(content != "")
        .withColumn("line_hash", F.xxhash64(content))
        .drop("line")
    )


def find_cross_site_lines(
    sightings: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """The boilerplate: ``line_hash``, ``n_sites``, and whether that number is ``exact``."""
    low, high = rule.doubtful_range()
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", rule.sketch_bits))
    spread = sightings.groupBy("line_hash").agg(estimate.alias("n_sites"))
    spread = materialize(spread.filter(F.col("n_sites") >= low), "spread")
    doubtful = prepare_lookup_table(spread.filter(F.col("n_sites") <= high), "doubtful")
    counted = (
        sightings.join(doubtful, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact"))
        .filter(F.col("n_sites") >= rule.min_sites)
    )
    certain = spread.filter(F.col("n_sites") > high).withColumn("exact", F.lit(False))
    return certain.unionByName(counted)


def _find_lines_to_remove(
    docs: DataFrame, site: str, rule: BoilerplateRule
) -> DataFrame:
    """Per distinct text with boilerplate: those lines' ``positions``, and a ``home_site``."""
    sightings = materialize(extract_line_occurrences(docs, site), "sightings")
    boilerplate = prepare_lookup_table(
        find_cross_site_lines(sightings, rule), "boilerplate"
    )
    removals = (
        sightings.join(boilerplate, "line_hash", "left_semi")
        .groupBy("key")
        .agg(
            F.collect_set("position").alias("positions"),
            F.min("site").alias("home_site"),
        )
    )
    return prepare_hash_join_side(removals, "removals")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _remove_lines(positions: Column) -> Column:
    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(
            F.transform(places, lambda place: F.get(lines, place)), "\n"
        )

    return F.when(positions.isNull(), F.col("text")).otherwise(
        let(_split_lines(), kept)
    )
