"""Helpers for building synthetic test documents."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "one",
    "no\u00a0break \x00 \x1f",
    "Ünï 漢字 🙂 e\u0301",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 1_000_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"wé{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding a constant column for each name in ``extra_columns``."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs_df.withColumns({name: F.lit("extra") for name in extra_columns})


def query_sql(statement: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()
