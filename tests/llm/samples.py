"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from drawlake.llm.tables import SCHEMAS

SYLLABLES = {
    "north": "sk ov ald rek st und ig tor".split(),
    "south": "la mi ño que ra ción lo sé".split(),
    "east": "zh ang xi wu ling mei yu qo".split(),
}

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "12 34 !!",
    "x",
    "雾😀 é\x00  \x1c z\r\n",
    "y" * 300_000,
]


def random_line(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate one line of random words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def random_paragraphs(
    rng: random.Random, count: int, num_words: int = 8, language: str = "north"
) -> list[str]:
    """Generate a list of single-line paragraphs of random words."""
    return [random_line(rng, num_words, language) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values, padding the rest with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    )
