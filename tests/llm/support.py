"""Small test corpora and naive reference implementations of the operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from homeward.llm.corpus import tokenizer_path
from tests.support import table

SYLLABLES = ("ba", "ko", "mi", "tur", "sel", "on", "dra", "é", "ni", "pho", "lu", "ges")

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "content",
    "text_hash",
    "kept",
    "fingerprint",
    "score",
    "matches",
    "length",
    "offset",
    "start",
    "size",
    "payload",
    "language",
    "grade",
    "message",
    "position",
    "_salt",
    "_right_doc_id",
    "odd.name",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null, blank and very long text, a duplicate row, a duplicate ID, null IDs, and special characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4, 150_000)),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (-(2**63), "\x00"),
    (2**63 - 1, "İstanbul ΟΔΟΣ 中文 🐾 é x <|endoftext|> it's 1,000"),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string").repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None if len(name) % 2 else name).cast("string")
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def read_parquet_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            data_dir / f"{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and return its token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
