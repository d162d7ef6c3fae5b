"""Allowing and blocking pages by URL, with blocks that follow a page to its aliases. Built-in operators only.

Redirects and canonical links say that two addresses are the same page. Their connected components are the classes
of aliases, and a block on any address of a class, crawled or not, reaches all of it that no rule allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.llm.expressions import let
from weathermart.llm.urls import (
    ascii_lower,
    canonicalize_url,
    extract_host,
    extract_path,
    resolve_url,
)
from weathermart.operators.components import connected_components
from weathermart.operators.joins import skew_join
from weathermart.sources.scratch import drop_materialized, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)\s[^<>]*"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)\s[^<>]*"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"']+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_through`` to every row of ``url`` and ``html``.

    A rule (``RULE_SCHEMA``) fits its host and all subdomains where the path starts with the rule's. The longest one
    decides, and allow wins a tie; rules without a host or a known verdict are ignored. A page without a rule is
    blocked if a rule blocks one of its aliases, the first of which is ``blocked_through``, and is otherwise allowed.
    So is a page whose URL is null or has no host. ``redirects`` adds links from ``url`` to ``target``, such as those
    of a crawl log, to the ones that the pages declare.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(links)
    urls = (
        pages.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    parts = extract_host(F.col("url")).alias("host"), extract_path(F.col("url")).alias(
        "path"
    )
    addresses = materialize(
        urls.select("url", *parts, canonicalize_url(F.col("url")).alias("node"))
    )
    ruled = materialize(_with_best_rule(addresses, rules))

    roots = connected_components(
        links.select(
            *(canonicalize_url(F.col(end)).alias(end) for end in links.columns)
        )
    )
    classed = materialize(
        ruled.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    blocked = (
        classed.filter(F.col("verdict") == BLOCK)
        .groupBy("root")
        .agg(F.min("url").alias("alias"))
    )
    through = F.when(F.col("rule").isNull(), F.col("alias"))
    verdict = F.coalesce("verdict", F.when(through.isNotNull(), BLOCK))
    found = skew_join(classed, blocked, ["root"], "left")
    found = found.select(
        "url", "rule", verdict.alias("verdict"), through.alias("blocked_through")
    )
    decided = found.filter(F.col("verdict").isNotNull())
    joined = skew_join(
        pages.select("url", F.struct("*").alias("page")), decided, ["url"], "left"
    )
    drop_materialized(links, addresses, ruled, roots, classed)

    judged = (
        F.col("page")
        .withField("host", extract_host(F.col("url")))
        .withField("path", extract_path(F.col("url")))
        .withField("rule", F.col("rule"))
        .withField("verdict", F.coalesce("verdict", F.lit(ALLOW)))
        .withField("blocked_through", F.col("blocked_through"))
    )
    return joined.select(judged.alias("page")).select("page.*")


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """A row of ``url`` and ``target`` for each page's first canonical link and first refresh redirect."""

    def targets(html: Column) -> Column:
        patterns = (_CANONICAL_TAG, _HREF), (_REFRESH_TAG, _REFRESH_TARGET)
        return F.array(
            *(
                F.regexp_extract(F.regexp_extract(html, tag, 0), value, 1)
                for tag, value in patterns
            )
        )

    found = F.array_remove(
        let(
            F.regexp_replace(F.coalesce("html", F.lit("")), _COMMENT_OR_SCRIPT, ""),
            targets,
        ),
        "",
    )
    target = resolve_url(
        F.col("url"), F.replace(F.col("reference"), F.lit("&amp;"), F.lit("&"))
    )
    return pages.select("url", F.explode(found).alias("reference")).select(
        "url", target.alias("target")
    )


def _with_best_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Match by an equi-join on the ends of the host, so that the list of rules may be of any size."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("start"),
        "verdict",
    )
    deepest = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -depth) for depth in range(1, deepest + 1))
        )
    )
    name = F.concat("domain", "start")
    candidate = F.struct(
        F.length(name), F.col("verdict") == ALLOW, name.alias("rule"), "verdict"
    )
    return (
        skew_join(
            addresses.withColumn("domain", F.explode(domains)),
            rules,
            ["domain"],
            "left",
        )
        .groupBy("url", "node")
        .agg(
            F.max(F.when(F.col("path").startswith(F.col("start")), candidate)).alias(
                "best"
            )
        )
        .select("url", "node", "best.rule", "best.verdict")
    )
