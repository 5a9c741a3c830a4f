"""High-recall generation of candidate PII spans."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatewatch.llm.columns import text_key

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "national_id", "iban", "secret")

CONTEXT_CHARS = 32

# The shortest possible PII value is an email address such as a@b.c.
MIN_CHARS = 5

# Every candidate pattern requires one of these, so texts without a match are skipped.
PREFILTER_PATTERN = r"(?i)[0-9@:\[(]|dot"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10 of a non-empty digit string (0 for a valid card number)."""

    def luhn_term(character: Column, index: Column) -> Column:
        digit = character.cast("int")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return F.when(
        F.length(digits).between(12, 19), luhn_remainder(digits) == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for one PII kind. Matches that pass ``strict_rule`` bypass the model threshold."""

    kind: str
    pattern: str
    strict_rule: Callable[[Column], Column] | None = None


# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant for
# inputs of any length. They do not change what the strict patterns match.
_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
        lambda _: F.lit(True),
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", is_card),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidatePattern(
        "email",
        rf"(?i)(?<!{_LOCAL}){_LOCAL}++"
        rf"(?:{_AT}{_LABEL}(?:(?:\.|{_DOT}){_LABEL})++| at {_LABEL}(?:{_DOT}{_LABEL})++)",
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    CandidatePattern(
        "card", r"\b(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b"
    ),
    CandidatePattern(
        "phone",
        r"(?<![\w+])(?:0\d(?:[ .]\d\d){4}|(?:\(\d{2,5}\)|\d{2,5})[ ./-]?\d{3,4}[ .-]?\d{3,5})\b",
    ),
    CandidatePattern("national_id", r"\b\d{3}[ -]?\d\d[ -]?\d{4}\b"),
    CandidatePattern("iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"),
    CandidatePattern("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"),
)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text (``key``), pattern index (``generator``) and match.

    The other columns are ``kind``, ``start`` and exclusive ``end`` in code points, ``value``,
    the context ``before`` and ``after`` it, and whether it passes a ``strict`` rule. Matches of
    a single pattern are leftmost and non-overlapping; matches of different patterns may overlap.
    """
    text = F.col("text")
    match_exprs = [
        F.when(
            text.rlike(generator.pattern),
            F.struct(
                F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values"),
                F.split(text, generator.pattern).alias("gaps"),
            ),
        )
        for generator in CANDIDATE_PATTERNS
    ]
    scanned = docs.filter(text.rlike(PREFILTER_PATTERN)).select(
        text_key().alias("key"), "text"
    )
    scanned = scanned.select(
        "key", F.posexplode(F.array(*match_exprs)).alias("generator", "found")
    )

    def build_match(value: Column, index: Column) -> Column:
        preceding_text = F.get("found.gaps", index)
        return F.struct(
            index.alias("place"),
            (F.length(preceding_text) + F.length(value)).alias("advance"),
            value.alias("value"),
            F.right(preceding_text, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("found.gaps", index + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        )

    matches = scanned.select(
        "key", "generator", F.inline(F.transform("found.values", build_match))
    )
    cumulative_window = Window.partitionBy("key", "generator").orderBy("place")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        matches.distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .filter(F.length("value") >= MIN_CHARS)
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "kind": F.get(
                    F.lit([generator.kind for generator in CANDIDATE_PATTERNS]),
                    "generator",
                ),
                "strict": _passes_strict_rule(),
            }
        )
        .drop("place", "advance")
    )


def _passes_strict_rule() -> Column:
    rule_results = [
        F.when(F.col("generator") == index, generator.strict_rule(F.col("value")))
        for index, generator in enumerate(CANDIDATE_PATTERNS)
        if generator.strict_rule
    ]
    return F.coalesce(*rule_results, F.lit(False))
