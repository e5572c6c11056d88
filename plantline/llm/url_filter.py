"""URL filtering by host and path rules, carried over to redirect and canonical aliases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.components import connected_components

#: Character references that stand in links, as patterns, with their characters; "&" comes last, so nothing is decoded twice.
REFERENCES = (("(?i)&(?:#0*47|#x0*2f|sol);", "/"), ("(?i)&(?:#0*58|#x0*3a|colon);", ":"), ("(?i)&(?:#0*61|#x0*3d|equals);", "="),
              ("(?i)&(?:#0*63|#x0*3f|quest);", "?"), ("(?i)&(?:#0*38|#x0*26|amp);", "&"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """A URL without scheme and fragment, which names the same page in every link."""
    return F.concat(host_of(url), F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1))


def rules_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (``allow`` or ``block``, host, path prefix)."""
    rows = [F.struct(F.lit(action).alias("action"), F.lit(host).alias("rule_host"), F.lit(path).alias("rule_path"))
            for action, host, path in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``action`` of the longest rule that fits ``host`` and ``path``, else nulls.

    A rule fits its host and every subdomain of it, for paths that start with the rule's.  Equal
    lengths go to the longer host, then to ``allow``.  Hosts are matched once each by their dotted
    suffixes, so a long rule list is an equi-join; a URL then looks only at its own host's rules.
    """
    hosts = urls.select("host").distinct()
    suffix = F.explode(F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))),
                                   lambda i: F.array_join(F.slice(F.split("host", r"\."), i, 1 << 20), ".")))
    order = F.struct((-F.length("rule_host") - F.length("rule_path")).alias("length"),
                     (-F.length("rule_host")).alias("host_length"), "action", "rule_host", "rule_path")
    fitting = (hosts.select("host", suffix.alias("rule_host")).join(rules, "rule_host")
               .groupBy("host").agg(F.array_sort(F.collect_set(order)).alias("fitting")))
    first = F.get(F.filter("fitting", lambda r: F.startswith(F.col("path"), r["rule_path"])), F.lit(0))
    found = urls.join(fitting, "host", "left").withColumn("found", first)
    return found.select(*urls.columns, F.concat("found.rule_host", "found.rule_path").alias("rule"),
                        F.col("found.action").alias("action"))


def page_links(pages: DataFrame) -> DataFrame:
    """Alias edges (``source``, ``target``) that pages state: canonical links and refresh redirects.

    Targets may be absolute, start with ``//`` or ``/``, or be relative to the page's folder;
    character references in them are decoded.
    """
    def attribute(tag: Column, name: str) -> Column:
        return F.regexp_extract(tag, rf"(?is)\b{name}\s*=\s*[\"']?([^\"'\s>]+)", 1)

    canonical = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    target = F.explode(F.array(attribute(canonical, "href"),
                               F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    found = pages.where(F.instr("url", "://") > 0).select("url", target.alias("to")).where("to != ''")
    for reference, character in REFERENCES:
        found = found.withColumn("to", F.regexp_replace("to", reference, character))
    scheme, to = F.substring_index("url", "://", 1), F.col("to")
    folder = F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    absolute = (F.when(F.instr(to, "://") > 0, to)
                .when(F.startswith(to, F.lit("//")), F.concat(scheme, F.lit(":"), to))
                .when(F.startswith(to, F.lit("/")), F.concat(scheme, F.lit("://"), host_of(F.col("url")), to))
                .otherwise(F.concat(scheme, F.lit("://"), host_of(F.col("url")),
                                    F.when(folder == "", F.lit("/")).otherwise(folder), to)))
    return found.select(F.col("url").alias("source"), absolute.alias("target"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``) by ``rules``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per row.  A page that
    a rule fits takes that rule's action.  Any other page takes the decision of its aliases: pages
    joined by redirects (``redirects`` holds further ``source``, ``target`` URLs) or canonical links,
    over any number of steps, are one resource; it is allowed if a rule allows any of its addresses,
    else blocked if a rule blocks one.  Without either, and for null or malformed URLs, it is allowed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    alias = links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"),
                         "source", "target").where("a != b").checkpoint()
    members = connected_components(alias, "a", "b")
    urls = alias.select(F.col("a").alias("node"), F.col("source").alias("url")).union(
        alias.select("b", "target")).dropDuplicates(["node"])
    judged = match_rules(urls.select("node", host_of(F.col("url")).alias("host"),
                                     path_of(F.col("url")).alias("path")), rules)
    named = members.join(judged.select("node", "action"), "node")
    # "allow" sorts before "block", so the minimum gives an explicit allowance precedence
    decided = named.groupBy("component").agg(F.min("action").alias("carried")).where("carried is not null")
    carried = members.join(decided, "component").select(F.col("node").alias("address"), "carried")

    rows = pages.select("page_id", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
                        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"),
                        address_of(F.col("url")).alias("address"))
    return match_rules(rows, rules).join(carried, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "carried", F.lit("allow")).alias("verdict"))
