"""Small test corpora and text helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÀB Ab ab cd \x00 \x1c 😀 日本語",
    "x" * 20_000,
    "again " * 300,
    "... !!! 123",
    " leading and trailing\n\n",
]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **columns,
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0, unless `ids` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string()), **columns})
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, plus one whose name needs quoting."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "odd.name")))


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
