"""Small test corpora. All texts, including the low-quality and toxic examples, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "the ing and er tion sh wh ould ed st ly or".split(),
    "bb": "ción que ña ado os ez rr mente ía ll ue as".split(),
    "cc": "sch ung keit ü ß ei ch ver ä tz pf lich".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "no break and\x1cother\x85separators are part of a word",
    "ÉÈ İß ΣΑΣ 中文 😀😀 é ́x",
    "1234 5678 !!! ...",
    "nul\x00byte " * 30,
    "a" * 700,
    "same line\nsame line\n\n \n\n \nsame line\r\nother",
    "<|endoftext|> it's <|STARTOFTEXT|>, 'tis he'll. x'!",
]

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    seps = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + rng.choice(seps)
        for _ in range(n_words)
    )


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row)) | {"n_chars": len(row[1] or "")}
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).coalesce(num_partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "_match", "_copy", "odd.name")}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
