"""Synthetic labeled sentences for bootstrapping a model when no annotations are available.

The model learns only what these templates cover. A model trained on annotated text from your own
corpus will perform better, and its thresholds will reflect how common each hard negative really is.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.llm.pii.candidates import extract_digits, luhn_remainder

# Each placeholder in a value template becomes a random character; a trailing ! is a Luhn check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + "ABCDEF",
    "~": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

_NEUTRAL_PREFIXES = "|and then |it was |see |of the |notes, "
_REFERENCE_PREFIXES = "order |order no. |invoice |serial: |tracking number |ref |ticket #|item |part |sku "
_SECRET_PREFIXES = (
    'token = "|api_key=|secret: |password = "|Bearer |access key |AUTH_TOKEN=|TOKEN = "'
)
_LONG_NUMBER_TEMPLATES = (
    "################|#### #### #### ####|####-####-####-####|###############"
)
_HASH_TEMPLATES = "|".join(
    ["%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40, "*" * 24, "*" * 40]
)

# Each entry is (PII kind, value templates, prefixes). An empty kind marks a hard negative.
TEMPLATES = (
    (
        "email",
        "????.??@?????.example|?????##@????.example.org",
        f"mail |contact: |{_NEUTRAL_PREFIXES}",
    ),
    (
        "email",
        "????? [at] ???? [dot] org|??.????(at)?????.net|???? at ?????? dot com|???#[at]???[dot]de",
        f"write to |email: |{_NEUTRAL_PREFIXES}",
    ),
    (
        "",
        "look at the dot above|pointed at a dot on|stare at that dot for",
        _NEUTRAL_PREFIXES,
    ),
    (
        "ip",
        "1#.#.1##.##|2001:db8::%%%%|fe80::%%%:%%%%:%%|2###:%%%:%%%%:%:%%:%%%%:%%%:%",
        _NEUTRAL_PREFIXES,
    ),
    (
        "ip",
        "1##.##.#.1##|2001:db8:%%%%::%|::1:%%%%",
        "client |login from |IP address: ",
    ),
    (
        "",
        "1#:##:##|0#:##:##:###|#:##:##|#.#.9###.###|1#.0.3##.9##",
        f"from |version |{_NEUTRAL_PREFIXES}",
    ),
    (
        "card",
        "###############!|#### #### #### ###!|####.####.####.###!|3### ###### ####!",
        f"card |paid with |{_NEUTRAL_PREFIXES}",
    ),
    (
        "card",
        _LONG_NUMBER_TEMPLATES,
        "credit card |card number: |Visa |Karte |carte no ",
    ),
    ("", _LONG_NUMBER_TEMPLATES, f"{_REFERENCE_PREFIXES}|{_NEUTRAL_PREFIXES}"),
    (
        "phone",
        "+## ## #### ####|(###) ###-####|###-###-####|0# ## ## ## ##|0## #### ####",
        _NEUTRAL_PREFIXES,
    ),
    (
        "phone",
        "(###) ###-####|###.###.####|### ### ####|##########|0###/######|0#.##.##.##.##",
        "call |phone: |Tel. |mobile |fax |call me on ",
    ),
    (
        "",
        "##########|########|###########|#########|### ### ###",
        f"total $|timestamp |{_NEUTRAL_PREFIXES}",
    ),
    (
        "",
        "###-###-####|###-##-####|##########|#########|978-#-####-####-#",
        f"ISBN |{_REFERENCE_PREFIXES}",
    ),
    (
        "",
        "20##-0#-1#|19##-20##|#####|## ## ##|+#.####|+## ###|20##0#1#",
        _NEUTRAL_PREFIXES,
    ),
    ("national_id", "###-##-####", f"SSN |{_NEUTRAL_PREFIXES}"),
    (
        "national_id",
        "#########|### ## ####|###-##-####",
        "SSN: |social security number ",
    ),
    (
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|NL## ^^^^ #### #### ##",
        f"IBAN |account: |{_NEUTRAL_PREFIXES}",
    ),
    (
        "",
        "^^##########|^^##^^^^####|^^## #### ####",
        f"{_REFERENCE_PREFIXES}|{_NEUTRAL_PREFIXES}",
    ),
    ("secret", _HASH_TEMPLATES, _SECRET_PREFIXES),
    (
        "secret",
        f"AKIA#{'~' * 15}|ghp_#{'*' * 35}|sk-#{'*' * 31}",
        f"{_SECRET_PREFIXES}|{_NEUTRAL_PREFIXES}",
    ),
    ("", _HASH_TEMPLATES, f"commit |sha256: |checksum = |hash |{_NEUTRAL_PREFIXES}"),
    (
        "",
        "????-??????-???-20##-?????|org/????/20##/##/??????|IMG_20##_####_??????",
        _NEUTRAL_PREFIXES,
    ),
)

SUFFIXES = '|.|, thanks| and so on| today.|" is all|\nNext line'


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000
) -> DataFrame:
    """Generate deterministic rows of ``text`` with ground-truth ``spans`` (kind, start, end)."""

    def sample_option(options: Column, salt: int) -> Column:
        choices = F.split(options, r"\|")
        return F.get(choices, F.pmod(F.hash("id", F.lit(salt)), F.size(choices)))

    def fill_placeholder(character: Column, index: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(item) for pair in PLACEHOLDERS.items() for item in pair)
        )
        alphabet = F.coalesce(alphabets[character], character)
        return F.substring(
            alphabet, F.pmod(F.hash(index, "id"), F.length(alphabet)) + 1, 1
        )

    template_index = (F.col("id") % len(TEMPLATES)).cast("int")
    kind, templates, prefixes = (
        F.get(F.lit(list(field)), template_index) for field in zip(*TEMPLATES)
    )
    samples = spark.range(n_examples, numPartitions=1).select(
        kind.alias("kind"),
        sample_option(prefixes, 1).alias("opening"),
        F.array_join(
            F.transform(F.split(sample_option(templates, 2), ""), fill_placeholder), ""
        ).alias("value"),
        sample_option(F.lit(SUFFIXES), 3).alias("ending"),
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    value = F.replace("value", F.lit("!"), check_digit.cast("string"))
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return samples.select(
        F.concat("opening", value, "ending").alias("text"),
        F.array_compact(F.array(F.when(F.col("kind") != "", span))).alias("spans"),
    )
