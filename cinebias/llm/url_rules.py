"""Block or allow pages by url rules, also under other addresses of the same page.

A rule names a host and the start of a path, and fits the host's subdomains too;
of several fitting rules the longest counts. Pages that no rule fits take part in
the second step: redirects and canonical links join the addresses of one page, and
a block decision on any of them holds for all, unless one of them is explicitly
allowed.

Rules and links may be large tables. Addresses meet only the rules of their own
host and its parents, by equal path beginnings, and linked addresses are grouped
as connected components.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.llm.components import components
from cinebias.llm.scratch import written

# host, path, verdict
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first '://', up to '/', '?' or '#'; A-Z lower-cased; empty without '://'."""
    return _lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to '?' or '#'; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """The url with a lower-case scheme and host and without its fragment: one name for one place."""
    start = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    return F.concat(_lower(start), F.regexp_extract(F.substr(url, F.char_length(start) + 1), r"(?s)^([^#]*)", 1))


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute, without quotes and with '&amp;' decoded; empty if missing."""
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.trim(F.replace(F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)]), F.lit("&amp;"), F.lit("&")))


def _resolved() -> Column:
    """The full url of ``link``, found on a page with this ``site`` and ``path``."""
    link = F.col("link")
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.substring_index("site", "//", 1), link))
            .when(link.startswith("/"), F.concat("site", link))
            .when(link.startswith("?"), F.concat("site", "path", link))
            .otherwise(F.concat("site", F.regexp_replace("path", r"[^/]*\z", ""), F.when(F.col("path") == "", "/").otherwise(""), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): the canonical link and the meta refresh of every page that has them."""
    tags = F.regexp_extract_all(F.regexp_replace("html", _HIDDEN, ""), F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    found = pages.where("url is not null").select("url", F.explode(tags).alias("tag")).select("url", *[_attribute(F.col("tag"), a).alias(a) for a in ("rel", "href", "http-equiv", "content")])
    canonical = F.array_contains(F.split(F.lower("rel"), r"\s+"), "canonical")
    later = F.regexp_extract("content", r"""(?is)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", 1)
    links = found.select("url", F.trim(F.when(canonical, F.col("href")).when(F.lower("http-equiv") == "refresh", later)).alias("link")).where("link <> ''")
    site, path = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1).alias("site"), path_of(F.col("url")).alias("path")
    return links.select("url", "link", site, path).select(F.col("url").alias("source"), _resolved().alias("target"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path, rule and verdict of every (host, path) of ``places`` that a rule fits.

    The longest rule counts; between equally long ones the longer host, and of two
    equal rules the one that allows.
    """
    known = written(rules.select(_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("start"), F.col("verdict") == "allow")
                    .toDF("rule_host", "start", "allows").where("rule_host is not null and allows is not null")
                    .groupBy("rule_host", "start").agg(F.max("allows").alias("allows")), "rules")
    lengths = written(known.select("rule_host", F.char_length("start").alias("n")).distinct(), "rule-lengths")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = (places.select("host", "path").distinct().select("host", "path", F.explode(parents).alias("rule_host"))
              .join(lengths, "rule_host").where(F.char_length("path") >= F.col("n"))
              .select("host", "path", "rule_host", F.expr("left(path, n)").alias("start")))
    rule = F.concat("rule_host", "start")
    best = F.max(F.struct(F.char_length(rule).alias("n"), F.char_length("rule_host").alias("h"), "allows", rule.alias("rule"))).alias("best")
    return (starts.join(known, ["rule_host", "start"]).groupBy("host", "path").agg(best)
            .select("host", "path", "best.rule", F.when(F.col("best.allows"), "allow").otherwise("block").alias("verdict")))


def linked_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """(node, linked): the verdict that every linked address takes from the addresses it is linked with.

    'allow' if a rule allows any of them, else 'block' if one blocks any; addresses without either are left out.
    """
    ends = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    grouped = written(components(ends), "aliases")
    placed = grouped.select("root", host_of(F.col("node")).alias("host"), path_of(F.col("node")).alias("path"))
    ruled = written(fitting_rules(placed, rules), "ruled-aliases")
    groups = written(placed.join(ruled, ["host", "path"]).groupBy("root").agg(F.min("verdict").alias("linked")), "alias-verdicts")
    return grouped.join(groups, "root").select("node", "linked")


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict ('allow' or 'block') of every row of ``pages``.

    Needs page_id, url and html; further columns are ignored. ``rules`` holds host,
    path and verdict, ``redirects`` (source, target) adds urls from a crawl's log to
    the links found in the pages. The verdict is that of the longest fitting rule,
    else that of the addresses linked with the page, else 'allow'. A null url, or
    one without '://', has an empty host and path and fits no rule. Null pages have
    no links. Repeated rows are each returned.
    """
    links = written(page_links(pages), "page-links")
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    rows = pages.select("page_id", address(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Both tables are written first, so that the joins can split a host or address that very many rows share.
    ruled = written(fitting_rules(rows, rules), "ruled-pages")
    linked = written(linked_verdicts(links, rules), "linked-pages")
    return (rows.join(ruled, ["host", "path"], "left").join(linked, "node", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "linked", F.lit("allow")).alias("verdict")))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(RULES, "host STRING, path STRING, verdict STRING"))
