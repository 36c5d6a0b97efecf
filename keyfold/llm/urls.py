"""Classify URLs with allow/block lists and association rules mined from labelled URLs, using native Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import (
    in_steps,
    lower_ascii,
    null_to_empty,
    pack_columns,
    unpack_columns,
    split_words,
)
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.sizes import fits_broadcast
from keyfold.session import create_small_df

ALLOW, BLOCK = "allow", "block"
RULES_DDL = "tokens array<string>, support long, confidence double"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{self.host}") & F.col(
            "path"
        ).startswith(self.path)


@dataclass(frozen=True)
class MiningConfig:
    """Rule mining thresholds. A rule must match at least a ``min_support`` fraction of the bad URLs and at least
    ``min_urls`` of them, with a confidence of at least ``min_confidence``.

    FP-growth enumerates frequent itemsets of every size, so a URL with more than ``basket_tokens`` tokens is split
    into baskets that together cover all its candidate combinations. The basket size does not affect the mined rules.
    """

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.9
    max_rule_tokens: int = 3
    basket_tokens: int = 9

    def __post_init__(self):
        if not 1 <= self.max_rule_tokens <= self.basket_tokens:
            raise ValueError(
                "a rule needs one token at least and must fit into a basket"
            )


def url_part(url: Column | str, group_index: int) -> Column:
    """Extract the host (1), path (2) or query (3) after the first ``://``. All are empty if ``://`` is missing."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group_index)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct lowercase alphabetic tokens, prefixed with their URL part, such as ``host:example``."""

    def tokenize_part(part: str, group_index: int) -> Column:
        words = split_words(F.lower(url_part(url, group_index)), r"\P{L}")
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine the combinations of ``tokens`` that predict a bad URL from rows with a ``url`` and a ``bad`` label.

    Each rule lists its tokens rarest first. ``support`` is the number of matching bad URLs, and ``confidence`` is the
    fraction of matching URLs that are bad. Supersets of another rule are pruned. Duplicate URLs count once, and are bad
    if a strict majority of their labels are. Null labels are ignored; with no bad URLs, no rules are returned.

    Tokens that occur in exactly the same URLs, such as a site's boilerplate, are mined as a single item.
    """
    spark = labelled_urls.sparkSession
    majority_labels = (
        labelled_urls.filter("bad IS NOT NULL")
        .groupBy("url")
        .agg(F.expr("avg(int(bad)) > 0.5 AS bad"))
    )
    with in_steps(spark) as steps:
        urls = majority_labels.select(
            _url_id().alias("id"), "bad", url_tokens("url").alias("url_tokens")
        )
        urls = steps.temporary(urls, "labelled-urls")
        min_count = max(
            config.min_urls, config.min_support * urls.filter("bad").count(), 1
        )
        is_frequent = F.col("support") >= min_count
        is_confident = F.col("confidence") >= config.min_confidence
        occurrences = urls.select("id", "bad", F.explode("url_tokens").alias("token"))
        tokens = steps.temporary(
            _aggregate_label_stats(
                occurrences, "token", "bit_xor(xxhash64(id)) AS holders"
            ).filter(is_frequent),
            "tokens",
        )
        items = tokens.groupBy("urls", "holders").agg(
            F.min("token").alias("token"), F.max(is_confident).alias("is_rule")
        )
        items = steps.temporary(items, "items")

        bad_url_items = enrich_by_foreign_key(
            occurrences.filter("bad"), items, ["token"], spread_by="id", how="inner"
        )
        baskets = steps.temporary(_build_baskets(bad_url_items, config), "baskets")
        if baskets.isEmpty():
            return create_small_df(spark, [], RULES_DDL)

        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / baskets.count())
            .fit(baskets)
            .freqItemsets
        )
        candidates = itemsets.filter(F.size("items") <= config.max_rule_tokens)
        candidates = steps.temporary(
            candidates.select(F.sort_array("items")["token"].alias("tokens")),
            "itemsets",
        )
        rules = (
            _aggregate_label_stats(_match_rules(urls, candidates), "tokens")
            .drop("urls")
            .filter(is_frequent & is_confident)
        )
        rules = steps.temporary(rules, "confident-rules")

        redundant_rules = _match_rules(
            rules.selectExpr("tokens AS id", "tokens AS url_tokens"), rules
        ).filter("tokens != id")
        minimal_rules = rules.join(
            redundant_rules.selectExpr("id AS tokens"), "tokens", "left_anti"
        )
        return steps.lasting(
            _expand_rules(minimal_rules, items, tokens, config), "url-rules"
        )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to rows with a ``url``.

    The longest matching listed rule takes precedence, with ties going to the first. If none matches, a URL is blocked
    when it contains all tokens of a mined rule. The highest-confidence mined rule is reported, with ties going to the
    lexicographically last. Null or malformed URLs have an empty host and path and are allowed. Existing columns with
    these names are overwritten. Rows are classified independently, so duplicates do not affect the result. Empty
    input produces an empty result.
    """
    df = pack_columns(
        pages,
        id=_url_id(),
        host=lower_ascii(url_part("url", 1)),
        path=url_part("url", 2),
    )
    matches = _match_rules(
        pages.select(_url_id().alias("id"), url_tokens("url").alias("url_tokens")),
        mined_rules,
    )
    best_match = F.max(
        F.struct("confidence", F.array_join("tokens", " ").alias("mined_rule"))
    )
    blocked = matches.groupBy("id").agg(best_match.alias("best")).select("id", "best.*")
    with in_steps(pages.sparkSession) as steps:
        blocked = steps.lasting(blocked, "blocked-urls")
    with_row_ids = df.withColumn("number", F.monotonically_increasing_id())
    df = enrich_by_foreign_key(
        with_row_ids, blocked, ["id"], spread_by="number", skewed_like=df
    )

    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    for rule in sorted(reversed(listed_rules), key=lambda rule: len(rule.name)):
        rule_name = F.when(rule.fits(), rule.name).otherwise(rule_name)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    df = df.withColumns({"rule": rule_name, "verdict": verdict})
    return unpack_columns(
        df, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def _url_id() -> Column:
    return F.unhex(F.md5(null_to_empty("url")))


def _aggregate_label_stats(df: DataFrame, key: str, *extra_exprs: str) -> DataFrame:
    agg_exprs = (
        "count(*) AS urls",
        "count_if(bad) AS support",
        "count_if(bad) / count(*) AS confidence",
        *extra_exprs,
    )
    return df.groupBy(key).agg(*map(F.expr, agg_exprs))


def _build_baskets(url_items: DataFrame, config: MiningConfig) -> DataFrame:
    """Split each URL's items into chunks and build a basket for every combination of ``max_rule_tokens`` chunks.

    An item that is already a rule gets its own basket, since no larger minimal rule can contain it. Itemsets that
    appear in several baskets are overcounted, which can add candidates but never lose any.
    """
    grouped = url_items.groupBy("id", F.when(F.col("is_rule"), F.col("token")))
    df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("urls", "token"))).alias("own")
    )
    chunk_size = config.basket_tokens // config.max_rule_tokens
    num_chunks = F.greatest(
        F.ceil(F.size("own") / chunk_size), F.lit(config.max_rule_tokens)
    ).cast("int")
    df = df.select("own", F.lit(0).alias("chunk"), F.slice("own", 1, 0).alias("items"))
    for remaining_chunks in reversed(range(config.max_rule_tokens)):
        df = df.withColumn(
            "chunk",
            F.explode(F.sequence(F.col("chunk") + 1, num_chunks - remaining_chunks)),
        )
        df = df.withColumn(
            "items",
            F.concat(
                "items",
                F.slice("own", (F.col("chunk") - 1) * chunk_size + 1, chunk_size),
            ),
        )
    return df.select("items")


def _expand_rules(
    rules: DataFrame, items: DataFrame, tokens: DataFrame, config: MiningConfig
) -> DataFrame:
    """Expand each rule into every combination of the tokens its items represent."""
    item_tokens = tokens.join(
        items.selectExpr("urls", "holders", "token AS item"), ["urls", "holders"]
    )
    expanded = rules.withColumn("spelling", F.slice("tokens", 1, 0))
    for pos in range(config.max_rule_tokens):
        joined = expanded.withColumn("item", F.get("tokens", pos)).join(
            item_tokens.select("item", "token"), "item", "left"
        )
        expanded = joined.select(
            *rules.columns, F.array_append("spelling", F.col("token")).alias("spelling")
        )
    return expanded.select(
        F.array_compact("spelling").alias("tokens"), "support", "confidence"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules to the URLs that contain all their tokens, using an inverted index on each rule's rarest token.

    Tokens not used by any rule are filtered out first to keep long URLs cheap. If the rules are too large to
    broadcast, fall back to a shuffle join, salting hot tokens by the URL's ``id``.
    """
    vocabulary = rules.select(F.explode("tokens").alias("token")).distinct()
    rule_index = rules.withColumn("token", F.col("tokens")[0])
    if fits_broadcast(rules):
        [rule_tokens] = vocabulary.agg(F.collect_list("token")).first()
        filtered = urls.withColumn(
            "url_tokens", F.filter("url_tokens", lambda token: token.isin(rule_tokens))
        )
        pairs = filtered.withColumn("token", F.explode_outer("url_tokens")).join(
            F.broadcast(rule_index), "token"
        )
    else:
        occurrences = (
            urls.withColumn("token", F.explode("url_tokens"))
            .drop("url_tokens")
            .distinct()
        )
        occurrences = enrich_by_foreign_key(
            occurrences, vocabulary, ["token"], spread_by="id", how="inner"
        )
        filtered = occurrences.groupBy(*occurrences.drop("token").columns).agg(
            F.collect_list("token").alias("url_tokens")
        )
        probes = filtered.withColumn("token", F.explode("url_tokens"))
        pairs = enrich_by_foreign_key(
            probes, rule_index, ["token"], spread_by="id", how="inner"
        )
    return pairs.filter("size(array_except(tokens, url_tokens)) = 0")
