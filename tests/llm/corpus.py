"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "doc node start end kind count kept score block a.b _salt".split()

_SYLLABLES = "ka lo mi ren tu sé ba dor ü pel vi no gra sha".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    tokens = words(seed, num_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_DOCS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "one"),
    (9005, "\ufeff😀 İstanbul ẞ \x00 日本語 x " * 3),
    (None, generate_text(9006, 40)),
    (None, None),
    (9007, generate_text(9007, 40)),
    (9007, generate_text(9007, 40)),
    (9008, generate_text(9008, 40)),
    (9008, generate_text(9009, 40)),
    (-9010, generate_text(9010, 30_000)),
    (9011, "x" * 70_000),
]


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a two-partition DataFrame with null ``lang`` and ``source`` plus conflicting columns."""
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    null_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit(None).cast("string"),
    }
    return (
        create_df(spark, "doc_id bigint, text string", rows)
        .coalesce(2)
        .withColumns(null_cols | extra_cols)
    )
