"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and any extra string columns. IDs default to a sequence from 0."""
    texts = list(texts)
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, **columns}))


def random_words(
    num_words: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words of two to nine letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def random_text(
    num_words: int, seed: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Return the output of ``random_words`` joined with spaces."""
    return " ".join(random_words(num_words, seed, alphabet))


def reference_tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def plain_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct shingles of ``width`` words. A shorter, non-empty text yields a single shingle."""
    words = reference_tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the documents, embeddings and labels in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def capture_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    df.explain()
    return capsys.readouterr().out
