"""Helpers for building small synthetic corpora from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession

from swathkit.llm.frames import create_local_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "tu", "sa", "ri", "vo", "pe", "du"),
    "bb": ("sch", "ung", "ver", "eit", "ach", "ön", "tz", "ie", "ber", "au"),
    "cc": ("до", "ра", "ни", "ко", "ве", "лы", "ст", "ой", "пр", "зу"),
}


def words(seed: object, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(f"{seed}{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def make_text(seed: object, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def replace_words(original_words: list[str], seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words and return the joined text."""
    edit_indices = set(
        random.Random(str(seed)).sample(range(len(original_words)), n_edits)
    )
    return " ".join(
        f"new{seed}" if i in edit_indices else word
        for i, word in enumerate(original_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, using each text's index as its ``doc_id``."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)
