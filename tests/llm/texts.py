"""Synthetic text and small DataFrames for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "it"]
SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ré",
    "so",
    "tü",
    "ve",
]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key row digest size count node root group class score kept tokens window start first shard "
    "host page matches value place copies target epoch finish origin message thread depth _salt"
).split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int = 120) -> str:
    tokens = words(seed, n_words)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples with optional lang and source fields."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \n\t", "en", "web"),
        (4, generate_prose(904, 40_000), "en", "books"),
        (5, generate_prose(905), "en", "web"),
        (5, generate_prose(905), "en", "web"),
        (6, generate_prose(906), None, "web"),
        (6, generate_prose(907), "en", None),
        (None, generate_prose(908), "xx", "web"),
    ]
