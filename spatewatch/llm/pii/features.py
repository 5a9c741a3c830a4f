"""Format and context features for classifying candidate PII spans."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from spatewatch.llm.pii.candidates import KINDS, is_card

# Keywords that typically precede each PII kind, and those that precede non-PII numbers and codes.
PII_KEYWORDS = {
    "email": "contact|e-?mail|mail|reach|write",
    "ip": "address|client|from|host|ip|ipv6|login|server",
    "card": "amex|card|carte|credit|debit|karte|mastercard|paid|tarjeta|visa",
    "phone": "call|cell|dial|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "national_id": "security|social|ssn|taxpayer",
    "iban": "account|bank|iban|konto|transfer",
    "secret": "apikey|auth|bearer|credential|key|password|secret|token",
}
NON_PII_KEYWORDS = (
    "build|checksum|commit|digest|hash|invoice|isbn|item|model|order|part|population|ref|release|"
    "section|serial|sha1|sha256|sku|ticket|timestamp|total|tracking|version"
)

# Character classes counted in each candidate value.
CHAR_COUNT_PATTERNS = (
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    "_",
    r"[\[(]",
)

# Value formats: hexadecimal, leading zero, time, date and known access key prefixes.
SHAPE_PATTERNS = (
    r"^\p{XDigit}+$",
    r"^0",
    r"^\d\d?:\d\d:\d\d",
    r"^(?:19|20)\d\d-?[01]\d-?[0-3]\d",
    r"^(?:AKIA|ASIA|AIza|gh[opsu]_|[sr]k[-_]|xox[abp]-)",
)

# Context immediately before a value (part of a longer identifier, an assignment, a currency symbol
# or #) and immediately after it (the rest of an identifier, a unit).
LEFT_CONTEXT_PATTERNS = (r"[\w.:/+-]\z", r"""[=:] ?["']?\z""", r"[$€£#] ?\z")
RIGHT_CONTEXT_PATTERNS = (
    r"^[.:/-]?\w",
    r"(?i)^ ?(?:bytes|dollars|eur|kg|km|ms|people|units|usd)\b",
)


def build_feature_vector() -> Column:
    """Build the feature vector for a row returned by ``find_candidate_spans``."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    has_pii_keyword = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _has_preceding_keyword(keywords))
            for kind, keywords in PII_KEYWORDS.items()
        )
    )
    features = [
        *(F.col("kind") == kind for kind in KINDS),
        F.col("generator"),
        F.col("strict"),
        is_card(value),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in SHAPE_PATTERNS),
        *(before.rlike(pattern) for pattern in LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in RIGHT_CONTEXT_PATTERNS),
        has_pii_keyword,
        _has_preceding_keyword(NON_PII_KEYWORDS),
    ]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _has_preceding_keyword(keywords: str) -> Column:
    return F.col("before").rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")
