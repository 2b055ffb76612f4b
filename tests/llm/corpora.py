"""Helpers for building small synthetic test corpora from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from visitloom.runtime import create_local_dataframe

_SYLLABLES = "ka lo mi ne su ta ri vo pé zu an ör".split()
_STOP_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0\0\0",
    "a b c",
    "😀 文字 é",
    "w" * 70_000,
]


def words(chance: random.Random, count: int) -> list[str]:
    """Generate random words: about a third are stop words, the rest have one to four syllables."""
    return [
        (
            chance.choice(_STOP_WORDS)
            if chance.random() < 1 / 3
            else "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        )
        for _ in range(count)
    ]


def prose(chance: random.Random, count: int) -> str:
    """Generate a text of ``count`` random words in ten-word sentences."""
    tokens = words(chance, count)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def replace_random_words(chance: random.Random, text: str, n_words: int) -> str:
    """Replace ``n_words`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for i, word in zip(
        chance.sample(range(len(tokens)), n_words), words(chance, n_words)
    ):
        tokens[i] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame; ``extra_columns`` hold "mine" to test name collisions."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: lit("mine") for name in extra_columns})
