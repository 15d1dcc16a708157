"""Filter URLs using allow/block lists and association rules mined from labelled URLs.

FP-growth finds the frequent token itemsets among blocked URLs. Each itemset is then evaluated on
all URLs and becomes a rule if it has enough confidence, has enough lift over the base rate, and
does not risk many false positives among unlabelled URLs.
Rules are matched through an inverted index keyed by each rule's rarest token, so a very common
token, such as a large site's name, produces few candidate rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from consort.llm.columns import ascii_lower, text_or_empty, with_derived_columns
from consort.llm.joins import lookup_join
from consort.sources.scratch import staged

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_SCHEMA = "tokens array<string>, anchor string, support long, confidence double"


class ListedRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to the next ``?`` or ``#``; empty without ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Extract distinct alphabetic tokens prefixed by URL component, e.g. ``host:casino``."""

    def tokenize(component: str, group: int) -> Column:
        text = lower(regexp_extract(text_or_empty(url), _URL_PATTERN, group))
        words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.85,
    max_rule_tokens: int = 3,
    basket_tokens: int = 10,
    min_lift: float = 2.0,
    max_collateral: float = 0.05,
) -> DataFrame:
    """Mine rules of the form "a URL with all these tokens is blocked" from labelled URLs.

    Null URLs are ignored. URLs are deduplicated by majority vote: blocked if most labels say so,
    unlabelled if all labels are null, and allowed otherwise. No rules are returned unless there
    is at least one blocked and one allowed URL.

    Args:
        labelled_df: Rows with ``url`` and the boolean label ``blocked``.
        min_support: Minimum fraction of blocked URLs that a rule must match.
        min_confidence: Minimum Laplace-smoothed confidence,
            (blocked matches + 1) / (labelled matches + 2), which discounts small counts.
        basket_tokens: Maximum basket size. Longer URLs are split into overlapping baskets, since
            n tokens have 2 ** n subsets. Does not affect the result.
        min_lift: Minimum ratio of a rule's odds of blocking to those of all labelled URLs.
        max_collateral: If a rule matches more than this fraction of unlabelled URLs, its smoothed
            false positive rate, (allowed matches + 1) / (all allowed + 2), must not exceed it.

    Returns:
        One row per minimal rule (one that contains no other rule), with its sorted ``tokens``,
        its rarest token as ``anchor``, its blocked URL count as ``support``, and ``confidence``.
    """
    if not (0 < min_support <= 1 and 0 < min_confidence < 1):
        raise ValueError("min_support must be in (0, 1], and min_confidence in (0, 1)")
    if min_lift <= 1:
        raise ValueError("min_lift must be above 1")
    if not 1 <= max_rule_tokens <= basket_tokens:
        raise ValueError("max_rule_tokens must be from 1 to basket_tokens")
    labels_by_url = labelled_df.where(isnotnull("url")).groupBy("url")
    urls = labels_by_url.agg((avg(col("blocked").cast("int")) > 0.5).alias("blocked"))
    urls = staged(urls.withColumn("tokens", url_tokens("url")), "urls")

    totals = urls.agg(*_rule_aggregates()).first()
    min_count_for_confidence = (2 * min_confidence - 1) / (1 - min_confidence)
    min_count = math.ceil(
        max(min_support * totals.support, min_count_for_confidence, 1) - 1e-9
    )
    if totals.support < min_count or not totals.allowed:
        return labelled_df.sparkSession.createDataFrame([], _RULE_SCHEMA)

    stats = (
        urls.select(explode("tokens").alias("key"), "blocked")
        .groupBy("key")
        .agg(*_rule_aggregates())
    )
    is_rule = _meets_rule_thresholds(totals, min_confidence, min_lift, max_collateral)
    stats = stats.where(col("support") >= min_count).withColumn("is_rule", is_rule)
    stats = staged(stats, "tokens")
    baskets = _build_baskets(
        urls.where("blocked"), stats, max_rule_tokens, basket_tokens
    )
    baskets = staged(baskets, "baskets")
    min_basket_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = int(
        labelled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fp_growth = FPGrowth(
        itemsCol="basket", minSupport=min_basket_support, numPartitions=num_partitions
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    candidates = _select_anchor_tokens(
        itemsets.where(size("items") <= max_rule_tokens), stats
    )

    rule_stats = (
        _matches(urls, candidates, "url").groupBy("rule").agg(*_rule_aggregates())
    )
    # Recheck support, since overlapping baskets can inflate an itemset's frequency.
    frequent = rule_stats.where(col("support") >= min_count)
    rules = staged(
        frequent.where(is_rule).select("rule.*", "support", "confidence"), "rules"
    )
    minimal_rules = (
        _matches(rules, rules, "tokens")
        .groupBy(*rules.columns)
        .count()
        .where("count = 1")
    )
    return staged(minimal_rules.drop("count"), "rules")


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Allow or block each ``url`` by its longest listed match, falling back to the mined rules.

    Ties between listed rules are broken by list order. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Duplicate rows get identical results.

    Args:
        pages: Rows with ``page_id`` and ``url``.
        mined_rules: The output of ``mine_block_rules``.

    Returns:
        The input rows with these columns added or overwritten: ``host``, ``path``, ``rule`` (the
        listed rule's host and path, or null), ``verdict``, and the ``mined_tokens`` and
        ``mined_confidence`` of the highest-confidence matching mined rule, or null.
    """
    urls = pages.select("page_id", "url", url_tokens("url").alias("tokens"))
    best_rule = F.max(struct("rule.confidence", "rule.tokens")).alias("best")
    best_matches = (
        _matches(urls, mined_rules, "page_id")
        .groupBy(col("url").alias("key"))
        .agg(best_rule)
    )

    def build_match_columns(match: Column) -> dict[str, Column]:
        return {
            "host": url_host("url"),
            "path": url_path("url"),
            "mined_tokens": match["best"]["tokens"],
            "mined_confidence": match["best"]["confidence"],
        }

    def build_verdict_columns(rule: Column) -> dict[str, Column]:
        mined_verdict = when(isnull("mined_tokens"), ALLOW).otherwise(BLOCK)
        return {
            "rule": rule["name"],
            "verdict": coalesce(rule["verdict"], mined_verdict),
        }

    joined = lookup_join(
        pages,
        col("url"),
        staged(best_matches, "hits"),
        build_match_columns,
        spread_by="page_id",
    )
    return with_derived_columns(
        joined, _longest_listed_match(listed_rules), build_verdict_columns
    )


def _longest_listed_match(rules: Sequence[ListedRule]) -> Column:
    branches = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        rule = struct(lit(host + path).alias("name"), lit(verdict).alias("verdict"))
        branches.append(when(is_match, rule))
    return coalesce(*branches, lit(None).cast("struct<name: string, verdict: string>"))


def _rule_aggregates() -> list[Column]:
    support = count_if("blocked")
    allowed = count_if(~col("blocked"))
    return [
        support.alias("support"),
        allowed.alias("allowed"),
        count_if(isnull("blocked")).alias("unlabelled"),
        count("*").alias("covered"),
        ((support + 1) / (support + allowed + 2)).alias("confidence"),
    ]


def _meets_rule_thresholds(
    totals: Row, min_confidence: float, min_lift: float, max_collateral: float
) -> Column:
    """Check an itemset's confidence, lift and false positive risk, given the overall counts."""
    support = col("support")
    allowed = col("allowed")
    lift = (support + 1) / (allowed + 1) / ((totals.support + 1) / (totals.allowed + 1))
    has_few_unlabelled = col("unlabelled") <= max_collateral * totals.unlabelled
    has_few_false_positives = allowed + 1 <= max_collateral * (totals.allowed + 2)
    is_confident = col("confidence") >= min_confidence
    return (
        is_confident
        & (lift >= min_lift)
        & (has_few_unlabelled | has_few_false_positives)
    )


def _build_baskets(
    urls: DataFrame, stats: DataFrame, max_rule_tokens: int, max_size: int
) -> DataFrame:
    """Build baskets of at most ``max_size`` tokens for FP-growth.

    Every rule that matches a URL is contained in one of that URL's baskets. Infrequent tokens are
    dropped, and a token that is a rule by itself gets its own basket, since it cannot be part of
    a longer minimal rule. If too many tokens remain, they are split into chunks, and every
    combination of ``max_rule_tokens`` chunks becomes a basket.
    """

    def get_rule_flag(token_stats: Column) -> dict[str, Column]:
        return {"confident": token_stats["is_rule"]}

    tokens = urls.select("url", explode("tokens").alias("token"))
    frequent_tokens = staged(
        lookup_join(tokens, col("token"), stats, get_rule_flag, "url").dropna(), "rated"
    )
    singletons = frequent_tokens.where("confident").select(
        array("token").alias("basket")
    )
    sorted_tokens = sort_array(collect_list("token")).alias("tokens")
    tokens_by_url = (
        frequent_tokens.where("NOT confident").groupBy("url").agg(sorted_tokens)
    )

    fits_basket = size("tokens") <= max_size
    chunk_size = max_size // max_rule_tokens
    chunk_index = col("part")
    num_chunks = ceil(size("tokens") / chunk_size).cast("int")
    chunked = tokens_by_url.where(~fits_basket).withColumns(
        {"basket": F.slice("tokens", 1, 0), "part": lit(-1)}
    )
    for remaining in range(max_rule_tokens, 0, -1):
        chunked = chunked.withColumn(
            "part", explode(sequence(chunk_index + 1, num_chunks - remaining))
        )
        chunk = F.slice("tokens", chunk_index * chunk_size + 1, chunk_size)
        chunked = chunked.withColumn("basket", concat("basket", chunk))
    return singletons.union(tokens_by_url.where(fits_basket).select("tokens")).union(
        chunked.select("basket")
    )


def _select_anchor_tokens(itemsets: DataFrame, stats: DataFrame) -> DataFrame:
    items = itemsets.select(
        array_sort("items").alias("tokens"), explode("items").alias("it")
    )
    item_counts = lookup_join(
        items, col("it"), stats, lambda row: {"covered": row["covered"]}, "tokens"
    )
    rarest_token = F.min(struct("covered", "it"))["it"]
    return item_counts.groupBy("tokens").agg(rarest_token.alias("anchor"))


def _matches(df: DataFrame, rules: DataFrame, spread_by: str) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of the row's tokens.

    Minimum support and maximum rule length bound the rule count, and so each posting list's size.
    """
    posting_list = collect_list(struct(*rules.columns)).alias("rules")
    index = staged(rules.groupBy(col("anchor").alias("key")).agg(posting_list), "index")
    tokens = df.withColumn("token", explode("tokens"))
    joined = lookup_join(
        tokens, col("token"), index, lambda row: {"rule": row["rules"]}, spread_by
    )
    candidates = joined.withColumn("rule", explode("rule")).drop("token")
    return candidates.where(size(array_except("rule.tokens", "tokens")) == 0)
