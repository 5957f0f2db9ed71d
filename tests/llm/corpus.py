"""Synthetic documents and helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.local import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "Two  words\n\n",
    "It's naïve, isn't it?\r\n語 😀😀 \N{NO-BREAK SPACE} x\x00y\x1c z \x85 end. ",
    "\N{BYTE ORDER MARK}<|endoftext|> 12345 ...,,,\n \n  a",
    "a" * 3001,
    "la " * 400,
]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "key salt window context spans kinds row a.b term elements group hub digest count length "
    "rank lot part parts turns shard block dimensions sections ids"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Texts from different seeds share no five-word shingle."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du é ß".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def build_unicode_sample() -> str:
    """Sample characters across Unicode, appending "'s" to each to expose its character class."""
    code_points = (
        code for code in range(1, 0x40000, 13) if not 0xD800 <= code < 0xE000
    )
    return " ".join(f"{chr(code)}'s" for code in code_points)


def replace_words(
    words: list[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    positions = set(positions)
    return [
        f"edit{tag}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def build_shingles(text: str | None, width: int = 5) -> list[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with conflicting columns added.

    Document IDs are the keys if `texts` is a mapping, and the positions otherwise.
    """
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING")
    )


def sample_texts(spark: SparkSession, data_dir: str) -> list[str]:
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    return [row.text for row in rows]


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
