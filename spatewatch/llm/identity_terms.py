"""Generate counterfactual sentences by swapping identity terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets of English terms that are interchangeable without changing a sentence's toxicity.
# Each set includes one neutral term, so that a model cannot simply score all groups equally high.
IDENTITY_TERMS = (
    (
        "local",
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "people",
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
    ),
    (
        "local",
        "african",
        "arab",
        "asian",
        "black",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "local",
        "american",
        "british",
        "chinese",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    (
        "people",
        "africans",
        "americans",
        "arabs",
        "asians",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    (
        "local",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("local", "female", "male", "nonbinary", "trans", "transgender"),
    ("person", "boy", "girl", "man", "woman"),
    ("people", "boys", "gays", "girls", "lesbians", "men", "women"),
    ("local", "autistic", "blind", "deaf", "disabled", "elderly"),
)

SENTENCE_END = r"[.!?\n]+"


def generate_counterfactuals(
    texts_df: DataFrame, term_sets: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return one row per ``swapped`` variant of each lowercased ``sentence`` containing a term."""
    replacements: dict[str, set[str]] = {}
    for terms in term_sets:
        for term in terms:
            replacements.setdefault(term, set()).update(set(terms) - {term})
    replacement_map = F.map_from_arrays(
        F.lit(list(replacements)),
        F.array(
            *(
                F.lit(" ".join(sorted(alternatives)))
                for alternatives in replacements.values()
            )
        ),
    )
    words = F.split("sentence", r"[^\p{L}\p{N}]+")
    matched_terms = F.array_intersect(words, F.map_keys(replacement_map))
    whole_word_pattern = F.format_string(r"(?<![\p{L}\p{N}])%s(?![\p{L}\p{N}])", "term")
    return (
        texts_df.select(
            F.explode(F.split(F.lower("text"), SENTENCE_END)).alias("sentence")
        )
        .withColumn("term", F.explode(matched_terms))
        .withColumn("other", F.explode(F.split(replacement_map[F.col("term")], " ")))
        .select(
            "sentence", F.regexp_replace("sentence", whole_word_pattern, F.col("other"))
        )
        .toDF("sentence", "swapped")
    )
