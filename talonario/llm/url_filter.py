"""Allow and block rules for URLs, passed on to pages that are the same page under another URL."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.components import connected_components
from talonario.llm.tables import read, stored

# (verdict, host, path): a rule fits its host and all subdomains, for paths that start like it.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_SITE = r"^((?s:.*?)://[^/?#]*)"
# The target of a canonical link or of an immediate refresh, whichever way its attributes stand.
_CANONICAL = [r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
              r"""(?is)<link\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)[^>]*\brel\s*=\s*["']?canonical\b"""]
_REFRESH = [r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
            r"""(?is)<meta\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)[^>]*\bhttp-equiv\s*=\s*["']?refresh\b"""]
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The host of a URL with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def alias_key(url: Column) -> Column:
    """One text for the URLs of a page that sites commonly redirect to each other.

    Scheme, ``www.``, fragment, query parameters that only track visitors, a closing slash and a
    closing ``.html`` make no difference.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(path_of(url), r"(/|\.html?)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"),
                                 lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")),
                        "&")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def exact_key(url: Column) -> Column:
    """A URL without its fragment, which never leaves the browser; its host in lower case."""
    return F.regexp_replace(F.concat(F.regexp_extract(url, "^((?s:.*?)://)", 1), host_of(url),
                                     F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*((?s:.*))$", 1)),
                            "#(?s:.*)$", "")


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` for the longest rule that fits, or null."""
    # Longest first; between equally long rules, one that allows.
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))
    return F.coalesce(*[
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in ranked])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` has it."""
    return F.transform(F.array(value), use)[0]


def _plain_path(url: Column) -> Column:
    """The URL with "." and ".." in its path carried out; at its end they leave a closing slash."""
    parts = F.aggregate(
        F.split(F.regexp_replace(path_of(url), r"(/\.\.?)$", "$1/"), "/"),
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == ".", done)
        .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(part))))
    return F.when(path_of(url).rlike(r"/\.\.?(/|$)"),
                  F.concat(F.regexp_extract(url, _SITE, 1), F.array_join(parts, "/"),
                           F.regexp_extract(url, r"^[^?#]*((?s:.*))$", 1))).otherwise(url)


def resolve(link: Column, url: Column) -> Column:
    """The URL that ``link`` stands for on the page ``url``; null if it has no host."""

    def whole(x: Column) -> Column:
        link, url = x["link"], x["url"]
        site = F.regexp_extract(url, _SITE, 1)
        folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
        return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
                .when(link.startswith("//"), F.concat(F.regexp_extract(site, "^[^/]*", 0), link))
                .when(link.startswith("/"), F.concat(site, link))
                .when(link.startswith("#"), url)
                .when(link.startswith("?"), F.concat(site, path_of(url), link))
                .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))

    found = _with(F.struct(link.alias("link"), url.alias("url")), whole)
    return _with(found, lambda x: F.when(x.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), _plain_path(x)))


def link_targets(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges that pages declare: ``source`` and ``target`` URLs."""
    html = F.col("html")
    found = F.array(*[F.regexp_extract(html, p, 1) for p in [*_CANONICAL, *_REFRESH]])
    base = F.regexp_replace(F.regexp_extract(html, _BASE, 1), "&amp;", "&")
    return (pages.where(F.lower(html).rlike(r"canonical|http-equiv"))
            .select("url", base.alias("base"), F.explode(F.array_distinct(found)).alias("link"))
            .where("link != ''")
            .select("url", F.regexp_replace("link", "&amp;", "&").alias("link"),
                    F.when(F.col("base") == "", F.col("url"))
                    .otherwise(resolve(F.col("base"), F.col("url"))).alias("base"))
            .select(F.col("url").alias("source"),
                    resolve(F.col("link"), F.col("base")).alias("target"))
            .where("target is not null"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None,
               redirects: DataFrame | None = None, alike: bool = False) -> DataFrame:
    """The verdict on every page's URL: ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` optionally adds known redirects
    as ``source`` and ``target`` URLs. A URL that a rule fits gets the verdict of its longest rule.
    Any other URL takes the decision of the pages that it is equivalent to: those that redirects and
    canonical links connect it with. With ``alike``, URLs that differ only in what ``alias_key``
    ignores count as one page without any link. An allowed URL among them allows it; otherwise a blocked one blocks it; without either
    it is allowed.

    A null URL, or one without ``://``, has an empty host and path, no rule, and is allowed.
    Repeated rows are judged one by one; other columns are ignored. Only built-in functions run.
    """
    rules = RULES if rules is None else rules
    key = alias_key if alike else exact_key
    judged = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                           path_of(F.col("url")).alias("path"))
              .withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("alias", F.when(F.col("host") != "", key(F.col("url")))))
    edges = link_targets(pages)
    if redirects is not None:
        edges = edges.unionByName(redirects.select("source", "target"))
    aliases = connected_components(edges.select(key(F.col("source")).alias("a"),
                                                key(F.col("target")).alias("b")))
    # Redirect targets that are no page themselves still carry their rule to the others.
    ends = edges.select(F.explode(F.array("source", "target")).alias("url"))
    known = (judged.select("alias", "own.verdict")
             .unionByName(ends.select(key(F.col("url")).alias("alias"),
                                      matching_rule(host_of(F.col("url")), path_of(F.col("url")),
                                                    rules)["verdict"].alias("verdict")))
             .where("verdict is not null").distinct())
    groups = aliases.toDF("alias", "group")
    decided = stored(
        known.join(groups, "alias", "left")
        .groupBy(F.coalesce("group", "alias").alias("group"))
        .agg(F.when(F.max(F.col("verdict") == "allow"), "allow").otherwise("block")
             .alias("passed_on")), "url-decisions")
    ruled = judged.where("own is not null").select("page_id", "host", "path", "own.rule",
                                                   "own.verdict")
    free = (judged.where("own is null").join(groups, "alias", "left")
            .withColumn("group", F.coalesce("group", "alias")).join(decided, "group", "left")
            .select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                    F.coalesce("passed_on", F.lit("allow")).alias("verdict")))
    return ruled.unionAll(free)


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages of ``folder`` under the standard rules."""
    return judge_urls(read(spark, folder, "pages"))
