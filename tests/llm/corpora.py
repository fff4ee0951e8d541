"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = """row row_key copies kept size weight target host path score place n_words block digest component_id
    token_ids quality signals payload record_id range a.b `x`""".split()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences from random syllables. Texts with different seeds share almost no shingles."""
    rng = random.Random(repr(seed))
    syllables = "ka lo mi ne su ta ri vo pé du ba xi on el ar um".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 10 + [",", "."]) for word in words)


def documents(
    spark: SparkSession, texts: list[str | None], source: str = "web"
) -> DataFrame:
    return spark.createDataFrame(
        [(doc_id, text, "en", source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (1, generate_text("plain", 60), "en", "web"),
    (1, generate_text("plain", 60), "en", "web"),
    (2, None, None, None),
    (3, "", "en", "web"),
    (4, " \t\r\n\x0b\x0c", "en", None),
    (None, generate_text("no id", 40), "en", "web"),
    (None, None, None, None),
    (5, generate_text("long", 40_000), "en", "books"),
    (6, "x" * 100_000, "en", "books"),
    (7, "a\x00b \U0001f600 É \x1c\x85 İ", "", ""),
    (8, generate_text("tie", 30), "en", "web"),
    (-9, generate_text("tie", 30), "en", "web"),
    (10, generate_text("one id", 25), "en", "web"),
    (10, generate_text("two texts", 35), "en", "web"),
    (2**63 - 1, generate_text("largest id", 30), "en", "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in each column, empty and very long texts, ties, duplicates and conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )
