"""Jobs that run each operator with its production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import language_model, quality
from keyfold.llm.bpe import Tokenizer
from keyfold.llm.decontamination import find_leaks
from keyfold.llm.frames import split_words
from keyfold.llm.html_extraction import (
    extract_main_text,
    load_labelled_pages,
    train_block_tree,
)
from keyfold.llm.jaccard import cluster_near_duplicates
from keyfold.llm.licenses import scan_licenses
from keyfold.llm.substrings import remove_repeated_passages
from keyfold.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    url_part,
)
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(load_labelled_pages(spark)),
    )
    return pages.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and maximum similarity (0 if none)."""
    docs = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on about 6/7 of them, flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(
        2
    )
    model = language_model.train(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = language_model.score(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 50,000-token BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def token_digest_columns() -> list[Column]:
    """Return token count and SHA-256 columns for verifying the ``ids`` and ``decoded`` text of a round trip."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    tokens = load_default_tokenizer(spark, tokenizer_dir).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokens.select("doc_id", *token_digest_columns())


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return URLs that reference a labelled document, flagged ``bad`` if the document is low quality or toxic."""
    doc_id = F.regexp_extract(url_part("url", 2), "/([0-9]+)", 1).try_cast("long")
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 0 OR toxic = 1) AS poor")
    )
    keyed_pages = pages.select("page_id", "url", doc_id.alias("doc_id"))
    joined = enrich_by_foreign_key(
        keyed_pages, doc_labels, ["doc_id"], spread_by="page_id"
    )
    return joined.filter("poor IS NOT NULL").selectExpr("url", "poor AS bad")


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from the labelled URLs."""
    return classify_urls(
        pages.select("page_id", "url"), URL_RULES, mine_rules(labelled_urls)
    ).drop("url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL, using pages with labelled documents as training data."""
    pages = read_table(spark, data_dir, "pages")
    return classify_pages(
        pages, label_urls(pages, read_table(spark, data_dir, "labels"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier passages, returning each document's word counts and a digest of the remaining words."""
    docs = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return docs.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate them against documents in the same language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(
        docs, quality.build_language_references(docs)
    ).select("doc_id", *quality.RESULT_COLUMNS)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
