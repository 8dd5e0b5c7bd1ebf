"""URL filtering by hand-written rules and by association rules mined from labelled URLs."""

from collections.abc import Sequence
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    format_string,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from playtally.llm.columns import text_or_empty
from playtally.operators.frames import union_all
from playtally.operators.joins import salted_join, weighed_lookup
from playtally.sources.workspace import materialize

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Label item for blocked examples. Trait ids are hexadecimal, so they cannot collide with it.
BLOCKED = "blocked"
MINED_RULE_SCHEMA = "items array<string>, key string, support double, confidence double"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The longest matching site rule sets the verdict, with ties broken by list order. If none
    matches, ``rule`` is null and the URL is blocked if it contains all tokens of a mined rule. The
    highest-confidence mined match is always reported in ``mined_rule`` and ``confidence``.

    The host is parsed after the first ``://``, with A-Z lowercased. A null URL, or one without
    ``://``, has an empty host and path and is allowed. Duplicate rows and null ids are preserved,
    and other columns are ignored.
    """
    urls = pages.select("page_id", text_or_empty("url").alias("url"))
    best_rule = F.max(struct("confidence", "support", "items"))
    mined_matches = (
        _join_matching_rules(
            urls.select("url", url_tokens(col("url")).alias("tokens")), mined_rules
        )
        .groupBy("url")
        .agg(
            array_join(best_rule["items"], " & ").alias("mined_rule"),
            best_rule["confidence"].alias("confidence"),
        )
    )
    host, path, _ = _parse_url(col("url"))
    mined_verdict = when(col("mined_rule").isNull(), "allow").otherwise("block")
    return (
        salted_join(urls, materialize(mined_matches), ["url"], "left")
        .withColumns({"host": host, "path": path})
        .withColumn("site", _longest_matching_rule(site_rules))
        .withColumn("verdict", coalesce("site.verdict", mined_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "site.rule",
            "verdict",
            "mined_rule",
            "confidence",
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.0005,
    min_confidence: float = 0.9,
    min_examples: int = 3,
    max_items: int = 3,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine association rules (``items`` => blocked) from rows of ``url`` and ``blocked``.

    A rule has up to ``max_items`` tokens. The blocked examples it matches must number at least
    ``min_examples``, a ``min_support`` fraction of all examples and a ``min_confidence`` fraction
    of its matches. Supersets of other rules are pruned. ``key`` is the least frequent item, used to
    index the rule.

    All qualifying rules are found regardless of URL length. ``basket_tokens`` limits the FP-growth
    basket size and does not affect the result. Unlabelled rows are dropped, and duplicate rows are
    counted separately.
    """
    examples = materialize(
        labelled_urls.filter(col("blocked").isNotNull()).select(
            monotonically_increasing_id().alias("example"),
            col("blocked").cast("boolean"),
            url_tokens(text_or_empty("url")).alias("tokens"),
        )
    )
    num_examples = examples.count()
    min_hits = max(min_examples, ceil(min_support * num_examples), 1)
    counts = count("*").alias("matched"), count_if("blocked").alias("hits")
    postings = examples.select("example", "blocked", explode("tokens").alias("token"))
    # Tokens that occur in exactly the same examples are collapsed into one "trait" and mined once.
    # Trait ids are prefixed with their count, so they sort by ascending frequency.
    digests = (bit_xor(xxhash64(lit(seed), "example")) for seed in (1, 2))
    trait_id = format_string("%012x%016x%016x", count("*"), *digests).alias("trait")
    frequent_tokens = weighed_lookup(
        postings.groupBy("token").agg(*counts, trait_id).filter(col("hits") >= min_hits)
    )
    if frequent_tokens.isEmpty():
        return labelled_urls.sparkSession.createDataFrame([], MINED_RULE_SCHEMA)

    metrics = {
        "support": col("hits") / num_examples,
        "confidence": col("hits") / col("matched"),
    }
    confident_trait = when(metrics["confidence"] >= min_confidence, col("trait"))
    example_traits = materialize(
        postings.join(frequent_tokens, "token")
        .groupBy("example", "blocked")
        .agg(
            collect_set("trait").alias("tokens"),
            collect_set(confident_trait).alias("sure"),
        )
    )
    baskets = materialize(
        _build_baskets(example_traits, max(basket_tokens, max_items), max_items)
    )
    candidates = _mine_confident_itemsets(baskets, min_hits, min_confidence, max_items)
    rules = materialize(
        _join_matching_rules(
            example_traits, candidates.withColumn("key", array_min("items"))
        )
        .groupBy("items", "key")
        .agg(*counts)
        .withColumns(metrics)
        .filter((col("hits") >= min_hits) & (col("confidence") >= min_confidence))
        .select("items", "key", *metrics)
    )
    redundant_rules = _join_matching_rules(
        rules.select(col("items").alias("tokens")), rules
    ).filter(size("tokens") > size("items"))
    minimal_rules = rules.join(
        redundant_rules.select("tokens").toDF("items"), "items", "left_anti"
    )
    return materialize(
        _expand_to_token_rules(minimal_rules, frequent_tokens, max_items)
    )


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, each prefixed with its component, as in ``host:casino``."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenize_part, ("host", "path", "query"), _parse_url(url)))
    )


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path, query


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        outcome = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), outcome)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_rule = lit(None).cast("struct<rule:string, verdict:string>")
    return coalesce(*map(match_rule, longest_first), no_rule)


def _build_baskets(examples: DataFrame, basket_size: int, max_items: int) -> DataFrame:
    """Build labelled baskets of up to ``basket_size`` traits without underestimating any rule.

    FP-growth enumerates every subset of a frequent basket, so long examples must be reduced.
    Blocked examples are split into combinations of ``max_items``, which can only increase a rule's
    hits. Allowed examples are truncated to their most frequent traits, which can only reduce its
    false positives. A ``sure`` trait is already a rule and gets its own basket, since any superset
    would be redundant.
    """
    singletons = examples.select(
        "blocked", explode(transform("sure", lambda trait: array(trait)))
    )
    most_frequent_first = sort_array(array_except("tokens", "sure"), asc=False)
    remaining = examples.select("blocked", most_frequent_first.alias("rest"))
    needs_split = col("blocked") & (size("rest") > basket_size)
    unsplit = remaining.filter(~needs_split).select(
        "blocked", F.slice("rest", 1, basket_size)
    )
    split = remaining.filter(needs_split).withColumn(
        "items", array().cast("array<string>")
    )
    for _ in range(max_items):
        split = split.select("*", posexplode("rest").alias("place", "next")).select(
            "blocked",
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            array_append("items", col("next")).alias("items"),
        )
    parts = (
        part.toDF("blocked", "items")
        for part in (singletons, unsplit, split.drop("rest"))
    )
    items = when(col("blocked"), array_append("items", BLOCKED)).otherwise(col("items"))
    return union_all(parts).select(items.alias("items"))


def _expand_to_token_rules(
    rules: DataFrame, frequent_tokens: DataFrame, max_items: int
) -> DataFrame:
    """Expand each trait-level rule into all combinations of one token per trait."""
    token_cols = [f"token_{index}" for index in range(max_items)]
    for index, name in enumerate(token_cols):
        trait_tokens = frequent_tokens.select(
            "trait", struct("matched", "token").alias(name)
        )
        rules = rules.withColumn("trait", get("items", index)).join(
            trait_tokens, "trait", "left"
        )
    rule_tokens = array_compact(array(*token_cols))
    items = array_sort(rule_tokens["token"])
    key = array_min(rule_tokens)["token"]
    return rules.select(items.alias("items"), key.alias("key"), "support", "confidence")


def _mine_confident_itemsets(
    baskets: DataFrame, min_hits: int, min_confidence: float, max_items: int
) -> DataFrame:
    fp_growth = FPGrowth(minSupport=(min_hits - 0.5) / baskets.count())
    items = array_sort(array_remove("items", BLOCKED))
    hits = F.max(when(col("blocked"), col("freq")))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.withColumn("blocked", array_contains("items", BLOCKED))
        .withColumn("items", items)
        .filter(size("items").between(1, max_items))
        .groupBy("items")
        .agg((hits / F.max("freq")).alias("confidence"))
        .filter(col("confidence") >= min_confidence)
        .select("items")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of its ``tokens``.

    The inverted index keys each rule by its least frequent token only, so common tokens produce
    very few join candidates.
    """
    probes = df.withColumn("key", explode("tokens"))
    candidates = probes.join(weighed_lookup(rules), "key")
    return candidates.filter(
        forall("items", lambda item: array_contains("tokens", item))
    )
