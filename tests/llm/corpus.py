"""Synthetic text generators and edge-case inputs that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# All intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = "row doc variant words spans cut leaks digest kept n_words score blocks host rule path token ids".split()

_STOP_WORDS = "the the the of of and to in a is".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences that mix random words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        random_word = "".join(
            rng.choices("aeioubdgklmnprst", k=rng.randint(3, 9))
        ) + rng.choice([""] * 8 + [",", "."])
        return rng.choice(_STOP_WORDS) if rng.random() < 0.35 else random_word

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break em\x1cfile\x85next \x00 nul",
    "Ünï 😀 İ K ſ 漢字 " * 12,
    "x" * 70_000,
    "go " * 3_000,
    "tick tock " * 40 + "\n\ntick tock\r\ntick tock\r\n",
    generate_text(1, 60_000),
]


def create_documents_df(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, coalesced to three partitions.

    If `clashing` is set, add extra columns whose names collide with the operators' own columns.
    """
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(["en"] * len(rows), pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)
