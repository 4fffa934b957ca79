"""URL filtering that follows redirects and canonical links, using only DataFrame functions.

A blocked site is often reachable at other URLs, such as mirrors, short links and former domains.
Redirects and canonical links form a graph whose connected components are groups of aliases for
the same page. A block on one URL propagates to the rest of its component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    length,
    struct,
    when,
)

from tillhouse.llm import urls
from tillhouse.llm.columns import lower_ascii, text_or_empty
from tillhouse.operators.graphs import connected_components
from tillhouse.sources.files import Steps

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by its matching rule, falling back to the rules of its aliases.

    `pages` has `page_id`, `url` and `html`; `rules` has `host`, `path` and `action`; `redirects`,
    the crawler's log of HTTP redirects, has `url` and `target`. Other columns are ignored. A rule
    matches by path prefix on its host and all subdomains. The longest rule takes precedence, and
    ties resolve to allow. A page with no matching rule is blocked if any of its aliases, crawled
    or not, is blocked and none is explicitly allowed.

    Returns one row per input row, including duplicates: `page_id`, `host`, `path`, `rule` (null if
    none matches), `verdict`, `alias_class` (the smallest normalized URL among its aliases) and
    `inherited_rule` (the block rule inherited from an alias). A null URL, or one without `://`, has
    an empty host and path, has no aliases and is allowed. Null HTML contributes no aliases. Rules
    without a host or a valid action are ignored. Empty input returns no rows.
    """
    url, target = col("url"), col("target")
    with Steps(pages.sparkSession) as steps:
        # Scan the HTML once and drop it, so that later stages shuffle only URLs.
        crawled = steps.keep(
            pages.select(
                "page_id",
                "url",
                urls.normalize_url(url).alias("node"),
                urls.extract_alias_targets(url, col("html")).alias("targets"),
            )
        )
        links = crawled.select("url", explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select(url, urls.resolve_url(url, target)))
        components = connected_components(
            links.select(
                urls.normalize_url(url).alias("node"),
                urls.normalize_url(target).alias("other"),
            )
        )
        all_urls = crawled.select("url").union(
            links.select(explode(array(url, target)))
        )
        rule_matches = steps.keep(
            _match_rules(all_urls, steps.store(_normalize_rules(rules)))
        )
        blocked = steps.keep(
            _with_alias_class(
                rule_matches.withColumn("node", urls.normalize_url(url)), components
            )
            .groupBy("alias_class")
            .agg(
                F.min("rule").alias("inherited_rule"),
                bool_or(col("action") == ALLOW).alias("has_allow"),
            )
            .filter(~col("has_allow"))
        )
    inherited_rule = when(col("rule").isNull(), col("inherited_rule"))
    alias_verdict = when(inherited_rule.isNotNull(), BLOCK).otherwise(ALLOW)
    return (
        _with_alias_class(crawled.join(rule_matches, "url", "left"), components)
        .join(blocked, "alias_class", "left")
        .select(
            "page_id",
            urls.extract_host(url).alias("host"),
            urls.extract_path(url).alias("path"),
            "rule",
            coalesce("action", alias_verdict).alias("verdict"),
            "alias_class",
            inherited_rule.alias("inherited_rule"),
        )
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.filter((col("host") != "") & col("action").isin(ALLOW, BLOCK)).select(
        lower_ascii(col("host")).alias("suffix"),
        text_or_empty("path").alias("prefix"),
        "action",
    )


def _match_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority `rule` and its `action` for each distinct `url` with a match."""
    rule = concat("suffix", "prefix")
    priority = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        urls_df.select(
            "url",
            explode(urls.host_suffixes(urls.extract_host(col("url")))).alias("suffix"),
        )
        .join(rules, "suffix")
        .filter(urls.extract_path(col("url")).startswith(col("prefix")))
        .groupBy("url")
        .agg(F.max(priority).alias("winner"))
        .select("url", "winner.rule", "winner.action")
    )


def _with_alias_class(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "alias_class", coalesce("root", "node")
    )
