"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from spatewatch.llm.tables import SCHEMAS
from spatewatch.sources.tables import table_path
from tests.support import make_arrow_table, make_df

SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi".split(),
    "bb": "zor vel brö sch ung eit ße".split(),
    "cc": "да не ко ли ст во пр".split(),
}

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "key start end value row data count label node first hash kind term".split()
)


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_documents(spark, texts, sources=None):
    """Create documents with sequential ids and extra columns whose names clash or need quoting."""
    rows = list(zip(range(len(texts)), texts, sources or [None] * len(texts)))
    return with_extra_columns(
        make_df(spark, rows, "doc_id bigint, text string, source string")
    )


def with_extra_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"])
    )


def collect_sorted(df, key="doc_id"):
    """Collect rows sorted by `key`, asserting that the extra columns are preserved."""
    rows = sorted(df.collect(), key=lambda row: row[key])
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
    )
    return rows


def make_edge_case_corpus():
    """Build a corpus with nulls, duplicate rows and ids, and empty, wordless and long texts."""
    item = generate_text("item", 30)
    docs = [
        (
            n,
            f"{generate_text(n, 60, lang)}\nAll rights reserved.",
            lang,
            f"site{n % 12}",
        )
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    docs += [docs[1]] * 30 + [
        (None, generate_text("no id", 90), "aa", "site1"),
        (None, generate_text("no id", 90), None, None),
        (2, generate_text("same id", 40), "aa", None),
        (70, None, None, "site1"),
        (71, "", "aa", "site2"),
        (72, " \n\t\n", "bb", "site3"),
        (73, "12345 !!!", None, "site3"),
        (
            74,
            f"{generate_text('long', 30_000)} {item} {generate_text('tail', 20)}",
            "aa",
            "site4",
        ),
        (75, "a" * 60_000, "aa", "site5"),
        (
            76,
            f"\ufeff😀\x00 ann@mail.example.com {generate_text('mail', 30)}",
            "aa",
            "site6",
        ),
        (None, None, None, None),
    ]
    template = "<nav>Home</nav><article><p>{}</p></article>"
    pages = [
        (n, f"https://a.example/{n}", template.format(generate_text(n, 9)))
        for n in range(6)
    ]
    return {
        "documents": [(*doc, len(doc[1]) if doc[1] else None) for doc in docs],
        "labels": [(n, 1, int(n % 7 == 0)) for n in range(60)]
        + [(1, 0, 1), (None, 1, 1), (3,)],
        "benchmark": [
            (1, item),
            (1, item),
            (2, None),
            (3, " .,"),
            (None, generate_text("mail", 12)),
        ],
        "pages": [
            *pages,
            pages[0],
            (None, None, None),
            (7, "", ""),
            (8, None, "<p>" * 9000 + "x"),
        ],
    }


def write_corpus(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(data_dir, name)
        )
    return str(data_dir)


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()
