"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"
STOP_WORDS = "the of and to a in is that it was for on".split()
SYLLABLES = "ka lo mi ren tu sha vel or ni da bre un ost el ya".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "nul\x00byte and wide spaces 　 here\u0085 too",
    "naïve café 東京タワー 🙂🙂 İstanbul ǅ",
    "  padded  twice \n\n\nlines\r\nlines\r\n it's 'll  ",
    "<|endoftext|> a  <|endoftext|>b",
    "a" * 300,
    "ab " * 200,
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row result block group tie receiver text_hash digest key range level count weight a.b".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(
            (word.capitalize() if i % 10 == 0 else word) + ("." if i % 10 == 9 else "")
        )
    return " ".join(words)


def make_documents_df(spark: SparkSession, data) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, DOCS_SCHEMA, data).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns and, ignoring case, its ``output_cols``."""
    names = [*INTERNAL_COLUMN_NAMES, *(name.upper() for name in output_cols)]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))
