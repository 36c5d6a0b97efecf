"""Detect license notices in documents with an exact set-containment join, using built-in Spark functions.

Text blocks and templates are token sets, ordered by ascending corpus frequency. If a block contains enough of a
template, their first shared token appears early in both. Only each template's prefix is therefore indexed, and length
and positional filters prune most candidate pairs before the overlap is computed (Xiao, Wang, Lin and Yu, 2008).
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import (
    with_columns_evaluated_once,
    in_steps,
    lower_ascii,
    null_to_empty,
    split_words,
)
from keyfold.llm.license_templates import PHRASES, TEMPLATES
from keyfold.session import create_small_df

SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
THRESHOLD = 0.8

# Line breaks that end a block: after a sentence (excluding the version abbreviation "v.") and around a line that is
# blank or has only comment markers. Line length is ignored because text may be wrapped at any width.
BLOCK_END = r"""[.!?](?<!\bv\.)["')\]*_]*[ \t\r]*\n|\n[ \t\r#*/;>-]*\n"""

# Caps the size of the broadcast index and of the token order literal in the query plan.
MAX_TEMPLATE_TOKENS = 100_000

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = THRESHOLD,
    block_separator: str = BLOCK_END,
) -> DataFrame:
    """Return one row per input row with its ``doc_id``, ``n_words``, phrase matches and template matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``n_base`` counts phrase
    occurrences, ``first_word`` and ``last_word`` are their first and last start positions (zero-based, null if there
    are none), and ``base_labels`` lists their labels.

    Text is split into blocks on the regex ``block_separator``. ``matches`` lists every block that contains at least a
    ``threshold`` fraction of a template's distinct words. ``score`` is the highest such containment, or 0. ``labels``
    combines the base labels with those of matches not subsumed by a better match in the same block, so version 3 of a
    license is not also reported as version 2. Ties are all kept. Labels are deduplicated, sorted and comma-separated.
    With the default separator, a notice is detected regardless of line wrapping.

    Null text is treated as empty and has no words or labels. Rows are scanned independently, so null and duplicate
    ids are allowed. Other columns are ignored, and empty input gives an empty result.
    """
    token_sets = [(label, set(_tokens(text))) for label, text in templates]
    if sum(len(tokens) for _, tokens in token_sets) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"templates may hold {MAX_TEMPLATE_TOKENS} tokens; scan for them in several calls"
        )
    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))

    with in_steps(docs.sparkSession) as steps:
        scanned = steps.lasting(
            _scan_documents(docs, phrases, vocabulary, block_separator),
            "license-blocks",
        )
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "tokens"))
    matches_by_row = _aggregate_matches_by_row(
        _containment_join(blocks, token_sets, vocabulary, threshold)
    )

    labels = F.array_union("base_labels", F.coalesce("labels", F.array()))
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _tokens(text: str) -> list[str]:
    return [
        word for word in re.split(SEPARATOR, text.encode().lower().decode()) if word
    ]


def _scan_documents(
    docs: DataFrame, phrases: LabelledTexts, vocabulary: list[str], block_separator: str
) -> DataFrame:
    """Tokenize and match phrases in one pass. Blocks keep only template tokens, as no others affect the overlap."""
    text_blocks = F.split(lower_ascii(null_to_empty("text")), block_separator)
    df = with_columns_evaluated_once(
        docs.select("doc_id", "text"),
        pieces=F.transform(text_blocks, lambda x: split_words(x, SEPARATOR)),
    )
    df = with_columns_evaluated_once(
        df,
        words=F.flatten("pieces"),
        blocks=F.transform(
            "pieces",
            lambda words: F.array_distinct(
                F.filter(words, lambda x: x.isin(vocabulary))
            ),
        ),
    )
    empty_array = F.array().cast("array<struct<label: string, start: long>>")
    df = with_columns_evaluated_once(
        df,
        places=F.concat(
            empty_array,
            *(
                _find_phrase_positions(F.col("words"), *phrase, empty_array)
                for phrase in phrases
            ),
        ),
    )
    return df.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "bigint(size(words)) AS n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "array_distinct(places.label) AS base_labels",
        "blocks",
    )


def _find_phrase_positions(
    words: Column, label: str, phrase: str, empty_array: Column
) -> Column:
    phrase_tokens = _tokens(phrase)

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (
                F.get(words, start + offset) == word
                for offset, word in enumerate(phrase_tokens)
            ),
        )

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
    positions = F.transform(
        starts,
        lambda start: F.struct(
            F.lit(label).alias("label"), start.cast("long").alias("start")
        ),
    )
    return F.when(
        F.array_contains(words, max(phrase_tokens, key=len)), positions
    ).otherwise(empty_array)


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, set[str]]],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    frequencies = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda token: frequencies.get(token, 0))

    template_rows, postings = [], []
    for template_id, (label, tokens) in enumerate(templates):
        sorted_tokens = [token for token in token_order if token in tokens]
        min_overlap = math.ceil(Fraction(str(threshold)) * len(sorted_tokens))
        template_rows.append((template_id, label, sorted_tokens))
        postings += [
            (token, template_id, min_overlap)
            for token in sorted_tokens[: len(sorted_tokens) - min_overlap + 1]
        ]
    spark = blocks.sparkSession
    prefix_index = F.broadcast(
        create_small_df(spark, postings, "token string, template int, needed int")
    )
    template_lookup = F.broadcast(
        create_small_df(
            spark, template_rows, "template int, label string, wanted array<string>"
        )
    )

    eligible_blocks = blocks.filter(
        F.size("tokens")
        >= min((min_overlap for *_, min_overlap in postings), default=1)
    )
    sorted_block_tokens = F.array_intersect(
        F.lit(token_order).cast("array<string>"), "tokens"
    )
    probes = eligible_blocks.select(
        "*", F.posexplode(sorted_block_tokens).alias("position", "token")
    )
    candidates = probes.join(prefix_index, "token").filter(
        "size(tokens) - position >= needed"
    )
    overlaps = with_columns_evaluated_once(
        candidates.join(template_lookup, "template"),
        shared=F.array_intersect("wanted", "tokens"),
    )
    # Emit each pair only at its first shared token to avoid a deduplication shuffle.
    matches = overlaps.filter("size(shared) >= needed AND token = shared[0]")
    return matches.withColumn("containment", F.size("shared") / F.size("wanted"))


def _aggregate_matches_by_row(matches: DataFrame) -> DataFrame:
    def subsumes(other: Column, match: Column) -> Column:
        other_rank, rank = (
            F.array(F.size(x["shared"]), x["containment"]) for x in (other, match)
        )
        return (other_rank > rank) & (
            F.size(F.array_except(match["shared"], other["shared"])) == 0
        )

    by_block = matches.groupBy("row", "block").agg(
        F.collect_list(F.struct("block", "template", "label", "containment")).alias(
            "matches"
        ),
        F.collect_list(F.struct("label", "containment", "shared")).alias("rivals"),
    )
    best_matches = F.filter(
        "rivals",
        lambda match: ~F.exists("rivals", lambda other: subsumes(other, match)),
    )
    return by_block.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"),
        F.flatten(F.collect_set(best_matches["label"])).alias("labels"),
    )
