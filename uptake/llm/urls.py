"""Allow and block decisions for web addresses, shared by the addresses of one page.

Rules name a host and a path; the longest that fits decides. An address without
a rule takes the decision of its aliases: addresses that redirect to each other
or name each other as canonical form connected components, found by Spark joins.
A component with a blocked address is blocked, unless a rule allows one of its addresses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import connected_components, written

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path of an address; both empty without ``://``."""

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), _UPPER, _LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    ``rules`` maps host and path, like ``example.com/en/``, to ``allow`` or
    ``block``. A rule also fits subdomains of its host. Each row tries every rule, so keep them to some hundreds.
    """
    found: Column = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def address_key(url: Column) -> Column:
    """A number for each address, whatever its scheme and fragment; without ``://`` the whole text counts."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)?", 1)
    return F.when(url.contains("://"), F.xxhash64(host, path, query)).otherwise(F.xxhash64(url))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Canonical links and immediate redirects that pages declare: ``source`` and ``target`` addresses."""
    url, html = F.col(url_column), F.col(html_column)

    def declared(sign: str, pattern: str) -> Column:
        return F.when(html.rlike(sign), F.regexp_extract(html, pattern, 1)).otherwise("")

    targets = pages.select(
        url.alias("source"), F.explode(F.array(declared("(?i)canonical", _CANONICAL), declared("(?i)http-equiv", _REFRESH))).alias("to")
    ).where("to <> ''")
    root = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return targets.select(
        "source",
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
        .when(F.col("to").startswith("/"), F.concat(root, "to"))
        .otherwise(F.concat(folder, "to")).alias("target"),
    )


def judge_urls(pages: DataFrame, rules: Mapping[str, str], redirects: DataFrame | None = None, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """A row per page: its columns but the HTML, in ``page``, and ``host``, ``path``, ``rule`` and ``verdict``.

    ``redirects`` adds ``(source, target)`` addresses to what pages declare. ``rule`` is
    null where none fits; such an address is blocked only through an alias. Null addresses, and those
    without ``://``, have an empty host and path and are allowed unless a rule
    fits. An empty table gives an empty result.
    """
    kept = [c for c in pages.columns if c != html_column]
    host, path = host_and_path(F.col(url_column))
    judged = (
        pages.select(F.struct(*kept).alias("page"), host.alias("_host"), path.alias("_path"), address_key(F.col(url_column)).alias("_key"))
        .withColumn("_found", longest_rule(F.col("_host"), F.col("_path"), rules))
    )
    links = page_links(pages, url_column, html_column)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    known = written(links.distinct(), "page-links")
    aliases = connected_components(known.select(address_key(F.col("source")).alias("a"), address_key(F.col("target")).alias("b")))
    ends = known.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    end_host, end_path = host_and_path(F.col("url"))
    decided = ends.select(address_key(F.col("url")).alias("node"), longest_rule(end_host, end_path, rules)["verdict"].alias("verdict"))
    blocked = (
        decided.join(aliases, "node").groupBy("component")
        .agg(F.bool_or(F.col("verdict") == "block").alias("block"), F.bool_or(F.col("verdict") == "allow").alias("allow"))
        .where("block and not coalesce(allow, false)")
    )
    shared = written(aliases.join(blocked, "component").select(F.col("node").alias("_key"), F.lit("block").alias("_shared")), "blocked-aliases")
    return judged.join(shared, "_key", "left").select(
        "page", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", "_shared", F.lit("allow")).alias("verdict"),
    )
