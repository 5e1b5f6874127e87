"""Filter pages by host and path rules and propagate blocks to URL aliases, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.lists import constant_array
from footfall.llm.urls import (
    normalize_url,
    extract_canonical_and_redirect_links,
    extract_host,
    lower_ascii,
    extract_path,
    resolve_url,
)
from footfall.operators.connectivity import find_component_roots
from footfall.plans.lineage import materialize, materialize_with_metrics
from footfall.plans.shapes import require_columns
from footfall.plans.skew import join_aggregate

ALLOW, BLOCK = "allow", "block"
_RULE_SCHEMA = "struct<action: string, host: string, path: string>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `apply_url_rules` from (action, host, path) tuples."""
    rule_array = constant_array(
        [dict(zip(("action", "host", "path"), rule, strict=True)) for rule in rules],
        _RULE_SCHEMA,
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (page_id, url, host, path, rule, verdict, blocked_alias) for each row of `pages`.

    `pages` must have `page_id` and `url` columns, and may have `html`.

    A rule (action, host, path) matches its host and all subdomains if the rule's path is a prefix of the URL's. The
    longest matching rule applies, and `allow` wins ties. The rules table may be of any size.

    Canonical links and refresh redirects in `html`, and a crawler's `redirects` (source, target), make URLs aliases
    of each other. Aliasing is symmetric and transitive, including through URLs that were not crawled. A page with no
    matching rule is blocked if a rule blocks any of its aliases, and is allowed otherwise. `blocked_alias` is the
    first such alias in sort order. A page that a rule allows stays allowed regardless of its aliases.

    A null URL, or one without `://`, has an empty host and path, no alias, and is allowed. Null html has no links.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output. A rule without a path
    matches all paths; one without a host or with an action other than `allow` or `block` raises ValueError.
    """
    require_columns(pages, "page_id", "url")
    rule_set, url = _RuleSet(rules), F.col("url")
    html = F.col("html") if "html" in pages.columns else F.lit("")
    parse_exprs = {
        "host": extract_host(url),
        "path": extract_path(url),
        "node": normalize_url(url),
        "links": extract_canonical_and_redirect_links(html),
    }
    parsed = materialize(
        pages.select(
            "page_id", "url", *(expr.alias(name) for name, expr in parse_exprs.items())
        )
    )

    links = parsed.select(F.col("node").alias("src"), F.inline("links"))
    if redirects is not None:
        require_columns(redirects, "source", "target")
        links = links.union(
            redirects.select(normalize_url(F.col("source")), F.lit(""), "target")
        )
    links_with_base = links.select(
        "src", "link", _resolve_link("base", F.col("src")).alias("base")
    )
    alias_edges = links_with_base.select(
        "src", _resolve_link("link", F.coalesce("base", "src")).alias("dst")
    )
    blocked_aliases = _find_blocked_aliases(find_component_roots(alias_edges), rule_set)

    pages_with_rules = join_aggregate(
        parsed, rule_set.decisions(parsed), ["host", "path"], "left"
    )
    inherited_block = F.when(F.col("action").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "action", F.when(inherited_block.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return join_aggregate(pages_with_rules, blocked_aliases, "node", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )


def _resolve_link(link_col: str, base: Column) -> Column:
    """Resolve a link to a normalized URL. The generator stops Spark inlining the large expression into later filters."""
    return F.explode(
        F.transform(F.array(resolve_url(F.col(link_col), base)), normalize_url)
    )


def _find_blocked_aliases(roots: DataFrame, rule_set: _RuleSet) -> DataFrame:
    """Return (node, blocked_alias) for every URL in an alias group that contains a blocked URL."""
    parsed = roots.withColumns(
        {"host": extract_host(F.col("node")), "path": extract_path(F.col("node"))}
    )
    blocked = join_aggregate(
        parsed,
        rule_set.decisions(parsed).filter(F.col("action") == BLOCK),
        ["host", "path"],
    )
    return join_aggregate(
        roots, blocked.groupBy("root").agg(F.min("node").alias("blocked_alias")), "root"
    ).drop("root")


class _RuleSet:
    """Validated rules, materialized so that Spark knows their size and broadcasts them only if the table is small."""

    def __init__(self, rules: DataFrame):
        require_columns(rules, "action", "host", "path")
        domain = lower_ascii(F.col("host"))
        prefix = F.coalesce("path", F.lit(""))
        is_valid = F.col("action").isin(ALLOW, BLOCK) & (F.col("domain") != "")
        normalized_rules, metrics = materialize_with_metrics(
            rules.select("action", domain.alias("domain"), prefix.alias("prefix")),
            n_unsound=F.count("*") - F.count_if(is_valid),
            n_labels=F.max(F.regexp_count("domain", F.lit(r"\.")) + 1),
        )
        if metrics["n_unsound"]:
            raise ValueError(
                f"{metrics['n_unsound']} rules lack a host or an action of '{ALLOW}' or '{BLOCK}'"
            )
        self._most_labels = metrics["n_labels"] or 1
        action = F.when(F.bool_or(F.col("action") == ALLOW), ALLOW).otherwise(BLOCK)
        self._rules = normalized_rules.groupBy("domain", "prefix").agg(
            action.alias("action")
        )
        self._lengths = normalized_rules.groupBy("domain").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )

    def decisions(self, urls: DataFrame) -> DataFrame:
        """Return (host, path, rule, action) for each distinct host and path in `urls` that matches a rule.

        Each path is truncated to every prefix length used by its domain's rules and matched with an equi-join. This
        avoids a cross product for sites with many pages and many rules.
        """
        domains = F.array_distinct(
            F.array(
                *(
                    F.substring_index("host", ".", -n - 1)
                    for n in range(self._most_labels)
                )
            )
        )
        domain_matches = join_aggregate(
            urls.select("host", "path", F.explode(domains).alias("domain")),
            self._lengths,
            "domain",
        )
        lengths = F.filter("lengths", lambda length: length <= F.length("path"))
        candidates = domain_matches.select(
            "host", "path", "domain", F.explode(lengths).alias("length")
        )
        matches = join_aggregate(
            candidates.withColumn("prefix", F.left("path", "length")),
            self._rules,
            ["domain", "prefix"],
        )
        matches = matches.withColumn("rule", F.concat("domain", "prefix"))
        best_match = F.max(
            F.struct(F.length("rule"), F.col("action") == ALLOW, "rule", "action")
        ).alias("best")
        return (
            matches.groupBy("host", "path")
            .agg(best_match)
            .select("host", "path", "best.rule", "best.action")
        )
