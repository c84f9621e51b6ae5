"""Small corpora for the tests. All texts are synthetic, including the spam and malformed ones."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from spinrank.llm import tables
from spinrank.llm.common.groups import ddl_to_arrow_schema

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé ñu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row row_key text_key text_id first_id copies count spans cut lines dropped place size
    rate target first region page title kept n_bytes item_ids group_id digest payload""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows with duplicates, shared passages and lines, spam and edge cases."""
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    duplicate_text = generate_text(rng, 60)
    banners = ["Accept cookies", "  ACCEPT COOKIES\t", "accept Cookies\r"]
    texts = [
        *(
            f"{banners[n % 3]}\n{generate_text(rng, 60)}\n\n{'Éa' if n % 2 else 'éa'}"
            for n in range(12)
        ),
        *(
            f"{generate_text(rng, 55)}\nnine times only\nnine times only"
            for _ in range(9)
        ),
        *(
            f"{generate_text(rng, 30 + n)} {passage[n * 7 :]} {generate_text(rng, 40)}"
            for n in range(6)
        ),
        *(
            apply_random_edits(rng, base_text, num_edits)
            for num_edits in (0, 0, 0, 1, 2, 3, 4, 5, 6, 9, 14)
        ),
        base_text.upper().replace(" ", " \t"),
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\x0b\x0c",
            "\n",
            "one",
            "One",
            "one two",
            "a\xa0b c\x85d\0",
        ),
        *("x" * 49, "x" * 50, "x" * 51, "x" * 3000, "ab" * 700, "ba" * 600),
        *("語" * 400, "語" * 30 + "誰"),
        "buy now and save\n" * 40,
        " ".join(f"{word}### |" for word in generate_text(rng, 60).split()),
        "\n".join(f"• {generate_text(rng, 8)}…" for _ in range(9))
        + "\n - and so on... ",
        generate_text(rng, 20_000) + " " + passage,
    ]
    doc_ids = rng.sample(range(-5, 500), len(texts))
    return [
        *zip(doc_ids, texts),
        *[
            (600, duplicate_text),
            (600, duplicate_text),
            (600, duplicate_text + " more"),
            (600, generate_text(rng, 70)),
        ],
        *[
            (None, base_text),
            (None, generate_text(rng, 80)),
            (None, None),
            (2**62, passage),
        ],
    ]


def to_documents(texts: list[tuple]) -> list[tuple]:
    """Add language, source and text length to each row, with some nulls in each column."""
    langs = ["en", "fr", None]
    sources = ["web", "web", "Books", "ärchiv", "", None, "web"]
    return [
        (
            doc_id,
            text,
            langs[(doc_id or 0) % 3],
            sources[(doc_id or 0) % 7],
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]


def make_edge_case_pages() -> list[tuple]:
    rng = random.Random(2)
    shared_html, same_url_html = (
        f"<title>Hi</title><p>{generate_text(rng, 40)}\r\n\r\n" for _ in range(2)
    )
    return [
        *(
            (n, f"http://example.com/{n}", f"<p>{generate_text(rng, 30 * n)}</p>")
            for n in range(1, 20)
        ),
        *(
            (n, f"http://example.com/copy {n}\r\nX: y", shared_html)
            for n in (31, 30, 32, None)
        ),
        *((40 + n, None, "é" * 49 + "x" * (1 + n // 2)) for n in range(4)),
        *[
            (50, "", None),
            (51, "u", ""),
            (None, None, None),
            (60, "t", same_url_html),
            (60, "t", same_url_html),
        ],
        (61, "t", same_url_html),
        (70, "long", generate_text(rng, 60_000)),
    ]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = ddl_to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(to_arrow_table(list(rows), schema)).coalesce(3)


def write_corpus(folder: Path, documents=(), pages=(), benchmark=()) -> str:
    for name, rows, schema in (
        ("documents", documents, tables.DOCUMENTS_SCHEMA),
        ("pages", pages, tables.PAGES_SCHEMA),
        ("benchmark", benchmark, tables.BENCHMARK_SCHEMA),
    ):
        pq.write_table(to_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_cols | {"a.b": create_map(lit(1), lit(2))})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def place(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
