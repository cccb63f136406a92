"""Allow or block pages by rules on their address, carried over to the other addresses of the same page."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.components import components
from finmart.session import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, all of its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of an address; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), pattern, i) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; of equally long ones that with the longer host. Null if none fits."""
    out = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        inside = (F.col(host) == rule.host) | F.col(host).endswith(f".{rule.host}")
        out = F.when(inside & F.col(path).startswith(rule.path), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def page_name(url: Column) -> Column:
    """One name for the addresses that servers redirect to each other: http and https, with and without ``www.``, a
    fragment, tracking parameters or a closing slash. Null without ``://``."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?i)(?<![^&]){TRACKING}(?:=[^&]*)?(?:&|$)", ""), "&$", "")
    name = F.concat(F.regexp_replace(host, r"^www\.|:(?:80|443)$", ""), F.regexp_replace(path, "/+$", ""), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(url.contains("://"), name)


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``url, target`` for every page that names its canonical address or sends its visitors on at once.

    Read are ``<link rel="canonical">`` and ``<meta http-equiv="refresh">`` with a whole address, one without scheme, or
    one from the host's root.
    """
    quoted = """\\s*=\\s*["']?\\s*"""
    canonical = F.regexp_extract(F.regexp_extract(html, rf"(?is)<link\b(?=[^>]*\brel{quoted}canonical\b)[^>]*>", 0), rf"""(?is)\bhref{quoted}([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, rf"(?is)<meta\b(?=[^>]*\bhttp-equiv{quoted}refresh\b)[^>]*>", 0), r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    found = pages.where(F.col(html).isNotNull()).select(F.col(url).alias("url"), F.explode(F.array(canonical, refresh)).alias("target"))
    target = F.regexp_replace("target", "&amp;", "&")
    origin = F.regexp_extract("url", r"(?s)^(.*?:)(//[^/?#]*)", 0)
    whole = F.when(target.startswith("//"), F.concat(F.lit("http:"), target)).when(target.startswith("/"), F.concat(origin, target)).when(target.contains("://"), target)
    return found.select("url", whole.alias("target")).where("target IS NOT NULL AND url LIKE '%://%'")


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    A page that a rule fits gets the verdict of the longest one. Any other page gets what rules say of its
    other addresses: addresses with one ``page_name`` and those that ``links`` (``url, target``) tie together, however long the chain.
    There, allow goes before block. Where no rule says anything, the verdict is ``default``.

    Every row stays, repeated ones too; columns with the new names are replaced. Addresses that are null or without ``://`` have an
    empty host and path, and get the default unless a rule fits. ``rules`` is configuration and becomes part of the plan.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"_host": host, "_path": path, "_page": page_name(F.col(url))}).drop(*{"host", "path", "rule", "verdict"} - {url})
    judged = judged.withColumn("_own", matching_rule(rules, "_host", "_path"))
    roots = _pages_of_one(links) if links is not None else None

    def at_root(rows: DataFrame) -> DataFrame:
        if roots is None:
            return rows.withColumn("_root", F.col("_page"))
        return rows.join(roots, "_page", "left").withColumn("_root", F.coalesce("_root", "_page"))

    said = judged.where("_own IS NOT NULL AND _page IS NOT NULL").select("_page", F.col("_own.verdict").alias("said")).distinct()
    said = at_root(said).groupBy("_root").agg(F.min("said").alias("_said"))  # allow comes before block
    ruled = judged.where("_own IS NOT NULL").withColumn("_said", F.lit(None).cast("string"))
    other = at_root(judged.where("_own IS NULL")).join(said, "_root", "left").select(*ruled.columns)
    new = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_own.rule"), "verdict": F.coalesce("_own.verdict", "_said", F.lit(default))}
    return ruled.unionByName(other).select(*[c for c in judged.columns if not c.startswith("_") or c in pages.columns], *[c.alias(n) for n, c in new.items()])


def _pages_of_one(links: DataFrame) -> DataFrame:
    """``_page, _root`` for every page name that links tie to a smaller one."""
    named = links.select(page_name(F.col("url")).alias("a"), page_name(F.col("target")).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    return components(stored(named, "page-links")).select(F.col("node").alias("_page"), F.col("root").alias("_root"))
