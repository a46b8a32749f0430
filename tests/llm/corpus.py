"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "nul\x00byte and\u00a0no-break\u2003spaces",
    "École ÉCOLE e\u0301cole İstanbul ΟΔΟΣ straße 日本語のテキスト 🙂",
    "it's <|endoftext|> x^2 ^ 1,000.5 (really)?! a'b.",
    "x" * 50_000,
]

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int = 8) -> str:
    sentences = (" ".join(words(rng, rng.randint(5, 14))) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with at most three partitions."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in _SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_reference_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
