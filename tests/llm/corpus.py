"""Synthetic texts and tables for testing the corpus operators."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 -- 34",
    "One",
    "ÉTÉ été İstanbul ΟΔΟΣ ß e\N{COMBINING ACUTE ACCENT}",
    "nul\0inside no\N{NO-BREAK SPACE}break \N{GREEN APPLE} 日本語のテキスト",
    "it's <|endoftext|>I'LL<|startoftext|> <|ENDOFTEXT|> 3.14",
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id key doc digest size node suspect lines origin hash _word _salt a.b".split()
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def assert_clashing_columns_survive(df: DataFrame, *extra_columns: str) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
    )


def read_column(folder: str, table: str, column: str) -> list:
    return pq.read_table(f"{folder}/{table}.parquet")[column].to_pylist()


def write_edge_case_corpus(folder: Path, empty: bool = False) -> str:
    """Write the four corpus tables, with edge-case rows or empty, and return the folder path."""
    passage = generate_text(40, 1)
    lines = "\n".join(generate_text(4, seed) for seed in range(10, 16))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        f"{passage.upper()} more",
        lines,
        f"x\n\n{lines}\ny",
    ]
    texts += [f"{generate_text(900, 2)} {passage}", generate_text(3000, 3)]
    urls = [
        None,
        "no scheme",
        "http://A.NET",
        "http://a.net/",
        "s://b.example.net/en/?x://y",
    ]
    urls += [
        "http://cnet/",
        "http://fan.com/#/a",
        "https://x.org/fr/1",
        "http://friend.com:80/\n",
    ]
    html = '<p>Some words.</p><a href="//a.net/">a</a> <A class=x HREF=HTTP://Friend.com:80>b</A>'
    vectors = [
        [1.0, -0.001],
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [],
        [1.0, -0.001, 9.0],
    ] * 2
    tables = {
        "documents": {
            "doc_id": range(-3, len(texts) - 3),
            "text": texts,
            "lang": [("en", "xx", None)[i % 3] for i in range(len(texts))],
            "source": ["src"] * len(texts),
            "n_chars": [text and len(text) or 0 for text in texts],
        },
        "benchmark": {
            "item_id": [10, 9, 9, None, 4, 5],
            "text": [passage, passage[:130], passage[:130], "one", None, "--"],
        },
        "pages": {
            "page_id": range(len(urls) + 1),
            "url": [*urls, "http://a.net/x"],
            "html": [None, ""] + [html] * (len(urls) - 1),
        },
        "embeddings": {
            "vec_id": range(-50, 25 * len(vectors) - 50, 25),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)
