"""Small synthetic corpora and reference implementations shared by the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "a",
    "  two  spaces\tand a tab \r\n\x0b\x0c end ",
    "nul\x00byte and\x1fcontrol",
    "Ärger ÜBER Straße İstanbul",
    "日本語のテキスト、句読点。",
    "emoji 😀😀 and no-break   space\u0085x",
    "12345 67.89 !!! ...",
    "it's <|endoftext|> we'll <s> don't",
    "a",
]
LONG_TEXTS = ["x" * 100_000, "long text, " * 110_000]

# Names that operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = (
    "score ids line document row size key label _salt _word kept_0 text_0 a.b".split()
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in _CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_words(rng: random.Random, n: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[], [new_word], [words[index], new_word]]
        )
    return words


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
