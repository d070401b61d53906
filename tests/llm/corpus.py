"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords \n",
    "no break and\x1cseparator\x85signs stay in words",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é ́ 中文 😀 it's 2024, isn't it?!",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "nul\x00byte # * $ % & | < >",
    "same line\nsame line\n \n \nsame line\r\nother",
    "x" * 5000,
]


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate ``num_words`` random words, twelve per line."""
    rng = random.Random(seed)
    words = (_word(rng.randrange(vocab_size)) for _ in range(num_words))
    return "".join(
        word + (" " if i % 12 else "\n") for i, word in enumerate(words, 1)
    ).rstrip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one with a dot in its name."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b")))


def _word(word_id: int) -> str:
    syllables = ("ta", "re", "on", "mi", "sul", "e", "ka", "do", "li", "ver")
    return "".join(syllables[int(digit)] for digit in str(word_id))[:7]
