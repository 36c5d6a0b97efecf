"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the Parquet tables, and processes the full
output of the previous stage. All stages but the last preserve their input columns, including extra ones. Null and empty
texts are dropped by the first stage and tolerated by the others. Duplicate rows are dropped by the second stage.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.decontamination import drop_contaminated
from keyfold.llm.frames import in_steps
from keyfold.llm.jaccard import drop_near_duplicates
from keyfold.llm.jobs import load_default_tokenizer, token_digest_columns
from keyfold.llm.quality import drop_low_quality, build_language_references
from keyfold.llm.substrings import remove_repeated_passages
from keyfold.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too far from their language's reference."""
    return drop_low_quality(docs, build_language_references(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and recompute ``n_chars``. No documents are dropped."""
    return remove_repeated_passages(docs, with_counts=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and the decoded text."""
    return (
        load_default_tokenizer(spark)
        .round_trip(docs)
        .select("doc_id", *token_digest_columns(), "ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with in_steps(spark) as checkpoints:
        for name, stage in filter_stages:
            docs = checkpoints.temporary(stage(spark, docs, sf_dir), name)
        return checkpoints.lasting(final_stage(spark, docs, sf_dir), final_name)
