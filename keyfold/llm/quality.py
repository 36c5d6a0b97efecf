"""Quality rules that compare each document with a per-language reference, using built-in Spark functions.

Prose in a given language has stable distributions of character classes and common words. All-caps text, runs of
symbols and keyword lists shift one of the two histograms, and the Jensen-Shannon distance measures how far. Texts are
never shuffled: all metrics are computed per row.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import (
    CheckpointManager,
    with_columns_evaluated_once,
    in_steps,
    null_to_empty,
    pack_columns,
    unpack_columns,
    split_words,
)
from keyfold.operators.collapse import top_per_key
from keyfold.operators.joins import enrich_by_foreign_key

# Character classes other than whitespace, lowercase or caseless letters, and symbols (the catch-all class).
MARKED_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}…¿、。，""",
}
CLASSES = ["white space", "small letters", *MARKED_CLASSES, "symbols"]

REPEAT_WINDOW = 8

# A duplicated text is hot if it exceeds this fraction of all rows, so there are at most 1 / MASS_COPY_SHARE hot texts.
MASS_COPY_SHARE = 0.001

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
)

_DOCUMENT_WEIGHT = 1 << 24


@dataclass(frozen=True)
class DistanceLimit:
    """A distance threshold of ``sqrt(limit ** 2 + noise / n)`` for a histogram of n observations.

    The second term allows for sampling noise in small samples. Samples smaller than ``min_length`` always pass.
    """

    limit: float
    noise: float
    min_length: int

    def passes(self, distance_col: str, length_col: str) -> Column:
        max_distance = F.sqrt(
            self.limit**2 + F.try_divide(F.lit(self.noise), length_col)
        )
        return (F.col(length_col) < self.min_length) | F.coalesce(
            F.col(distance_col) <= max_distance, F.lit(True)
        )


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``common_words`` applies to the per-word histogram, ``common_share`` to the pooled ratio.

    Sampling noise across sixteen word ratios is large enough to mask a short text with no common words. Pooling them
    gives a single ratio with a sixteenth of that noise.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    classes: DistanceLimit = DistanceLimit(limit=0.16, noise=12.0, min_length=60)
    common_words: DistanceLimit = DistanceLimit(limit=0.27, noise=6.0, min_length=40)
    common_share: DistanceLimit = DistanceLimit(
        limit=0.27, noise=6.0 / 16, min_length=40
    )


def build_language_references(
    docs: DataFrame, n_common_words: int = 16, min_documents: int = 10
) -> DataFrame:
    """Compute the median ``class_shares``, the ``common`` words and their mean ``word_shares`` for each ``lang``.

    All documents that contain words are weighted equally, so long low-quality documents cannot skew a reference.
    Heavily duplicated texts count only once for the same reason. A null language is treated as an empty string, and
    languages with fewer than ``min_documents`` get no reference. ``docs`` can be any corpus, such as the one being
    evaluated or a trusted one.
    """
    texts = docs.select(
        null_to_empty("lang").alias("lang"), null_to_empty("text").alias("text")
    )
    with in_steps(docs.sparkSession) as steps:
        tokenized = with_columns_evaluated_once(
            _deduplicate_hot_texts(texts, steps), words=split_words("text")
        ).filter("size(words) > 0")
        class_ratios = steps.temporary(
            _median_char_class_ratios(tokenized), "class-shares"
        )
        lang_stats = class_ratios.filter(F.col("documents") >= min_documents).join(
            _common_words(tokenized, n_common_words), "lang"
        )
        word_ratios = F.transform(
            "common.weight",
            lambda weight: weight / _DOCUMENT_WEIGHT / F.col("documents"),
        )
        references = lang_stats.select(
            "lang", "class_shares", F.col("common.word").alias("common"), word_ratios
        )
        return steps.lasting(
            references.toDF("lang", "class_shares", "common", "word_shares"),
            "language-references",
        )


def evaluate_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``RESULT_COLUMNS`` to a DataFrame with ``text`` and ``lang``, replacing any columns of the same name.

    ``word_chars`` counts characters in words, ``n_symbols`` occurrences of ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by an 8-gram that repeats in the text.
    ``base_failed`` is true if the text is too short or too repetitive. ``kept`` is true if it passes those base rules
    and its character-class, common-word and pooled common-word distances from the language's reference are all
    within their limits. Distances range from 0 to 1.

    Null text is treated as empty, so it has zero counts and fails. Without a reference, the distances are null and
    only the base rules apply. Rows are evaluated independently, so ids and duplicates have no effect. Empty input
    gives an empty result.
    """
    return unpack_columns(
        _apply_quality_rules(docs, references, rules), *RESULT_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with only their original columns."""
    return unpack_columns(_apply_quality_rules(docs, references, rules).filter("kept"))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2
        )
    )


def _apply_quality_rules(
    docs: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    df = pack_columns(docs, lang=null_to_empty("lang"), text=null_to_empty("text"))
    df = with_columns_evaluated_once(
        enrich_by_foreign_key(df, references, ["lang"], spread_by="text"),
        words=split_words("text"),
    )
    df = with_columns_evaluated_once(
        _with_char_class_ratios(df), seen=_word_ratios(F.col("common"), F.col("words"))
    )
    df = with_columns_evaluated_once(
        df,
        n_words=F.size("words").cast("long"),
        n_symbols=_count_chars("#*$%&|<>", "marked").cast("long"),
        n_dup_lines=_count_duplicate_lines(F.col("text")).cast("long"),
        n_repeat_words=_repeated_ngrams(F.col("words")).cast("long"),
        class_distance=jensen_shannon_distance(F.col("shares"), F.col("class_shares")),
        word_distance=jensen_shannon_distance(
            _append_remainder(F.col("seen")), _append_remainder(F.col("word_shares"))
        ),
        share_distance=jensen_shannon_distance(
            _pool_shares(F.col("seen")), _pool_shares(F.col("word_shares"))
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    within_limits = rules.classes.passes("class_distance", "word_chars")
    within_limits &= rules.common_words.passes("word_distance", "n_words")
    within_limits &= rules.common_share.passes("share_distance", "n_words")
    return df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _append_remainder(ratios: Column) -> Column:
    return F.array_append(ratios, F.greatest(1 - _array_sum(ratios), F.lit(0.0)))


def _pool_shares(ratios: Column) -> Column:
    return _append_remainder(F.array(_array_sum(ratios)))


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _count_chars(character_class: str, text_col: str) -> Column:
    return F.length(F.regexp_replace(text_col, f"[^{character_class}]+", ""))


def _with_char_class_ratios(df: DataFrame) -> DataFrame:
    """Add the ``CLASSES`` ratios as ``shares``. The most frequent characters are stripped first to shorten later scans."""
    stripped_text = F.regexp_replace("text", f"[ {string.ascii_lowercase}]+", "")
    df = with_columns_evaluated_once(
        df,
        chars=F.length("text"),
        word_chars=F.length(F.concat_ws("", "words")).cast("long"),
        marked=F.regexp_replace(stripped_text, r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""),
    )
    counts = F.array(
        F.col("chars") - F.col("word_chars"),
        F.col("word_chars") - F.length("marked"),
        *(
            _count_chars(character_class, "marked")
            for character_class in MARKED_CLASSES.values()
        ),
        F.length("marked") - _count_chars("".join(MARKED_CLASSES.values()), "marked"),
    )
    return with_columns_evaluated_once(
        df,
        shares=F.when(
            F.col("chars") > 0, F.transform(counts, lambda n: n / F.col("chars"))
        ),
    )


def _word_ratios(vocabulary: Column, words: Column) -> Column:
    """Return the relative frequency of each ``vocabulary`` word in ``words``.

    Words short enough to match are concatenated, and each count is derived from the bytes removed by deleting that word.
    """

    def compute_ratio(word: Column, joined: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        removed_bytes = F.octet_length(joined) - F.octet_length(
            F.replace(joined, padded)
        )
        return removed_bytes / F.octet_length(padded) / F.size(words)

    max_word_bytes = F.array_max(
        F.transform(vocabulary, lambda word: F.octet_length(word))
    )
    candidates = _let(
        max_word_bytes,
        lambda limit: F.filter(words, lambda word: F.octet_length(word) <= limit),
    )
    joined = F.concat(F.lit(" "), F.concat_ws("  ", candidates), F.lit(" "))
    return F.when(
        F.size(words) > 0,
        _let(
            joined,
            lambda text: F.transform(
                vocabulary, lambda word: compute_ratio(word, text)
            ),
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _repeated_ngrams(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash check rules out most texts before the exact sort and compare."""

    def double_window_width(hashes: Column, step: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return left.bitwiseXOR(F.shiftrightunsigned(right, step))

        return _let(
            hashes,
            lambda arr: F.zip_with(
                arr, F.slice(arr, step + 1, F.size(arr)), combine_hashes
            ),
        )

    def build_window(start: Column) -> Column:
        """Build the window word by word, since a slice would copy the whole array for each window."""
        window = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def is_duplicate(sorted_windows: Column, i: Column) -> Column:
        previous, current, following = (
            F.get(sorted_windows, i + shift)["window"] for shift in (-1, 0, 1)
        )
        return (current == previous) | (current == following)

    def count_newly_covered_words(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = double_window_width(hashes, step)
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    windows = F.transform(F.sequence(F.lit(0), n_windows - 1), build_window)
    duplicates = _let(
        F.sort_array(windows),
        lambda arr: F.filter(arr, lambda _, i: is_duplicate(arr, i)),
    )
    # Hashes past the last window are null, which adds one to the distinct count.
    may_have_duplicates = (n_windows > 1) & (
        F.size(F.array_distinct(hashes)) <= n_windows
    )
    return F.when(
        may_have_duplicates,
        _array_sum(_let(F.sort_array(duplicates["start"]), count_newly_covered_words)),
    ).otherwise(0)


def _deduplicate_hot_texts(texts: DataFrame, steps: CheckpointManager) -> DataFrame:
    texts = texts.withColumn("digest", F.xxhash64("lang", "text"))
    hot_counts = (
        texts.groupBy("digest")
        .count()
        .filter(F.col("count") > max(1, MASS_COPY_SHARE * texts.count()))
    )
    hot_digests = F.broadcast(steps.temporary(hot_counts, "mass-copies"))
    distinct_hot_texts = steps.temporary(
        texts.join(hot_digests, "digest", "left_semi").distinct(), "originals"
    )
    return texts.join(hot_digests, "digest", "left_anti").unionByName(
        distinct_hot_texts
    )


def _median_char_class_ratios(tokenized: DataFrame) -> DataFrame:
    """Compute median class ratios per language. Rounding to 3 decimals caps an exact median at about 1,000 counters."""
    medians = F.array(
        *(F.median(F.round(F.col("shares")[i], 3)) for i in range(len(CLASSES)))
    )
    df = (
        _with_char_class_ratios(tokenized)
        .groupBy("lang")
        .agg(F.count("*").alias("documents"), medians.alias("medians"))
    )
    normalized = F.transform(
        "medians", lambda ratio: F.try_divide(ratio, _array_sum(F.col("medians")))
    )
    return df.filter(_array_sum(F.col("medians")) > 0).select(
        "lang", "documents", normalized.alias("class_shares")
    )


def _common_words(tokenized: DataFrame, top_n: int) -> DataFrame:
    weighted_docs = tokenized.selectExpr(
        "lang", f"{_DOCUMENT_WEIGHT} div size(words) AS weight", "words"
    )
    weights = weighted_docs.select(
        "lang", F.explode("words").alias("word"), "weight"
    ).groupBy("lang", "word")
    weights = weights.agg(F.sum("weight").alias("weight"))
    return top_per_key(
        weights, "lang", [F.desc("weight"), F.col("word")], top_n, "common"
    )
