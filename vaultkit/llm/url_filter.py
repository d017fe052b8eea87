"""Allow and block rules for URLs, extended to the pages' aliases.

A rule names a host and the beginning of a path and holds for all subdomains;
the longest rule that fits decides. URLs without a rule take the decision of
their aliases: pages name other addresses of themselves by canonical links and
redirects, and connected components over these edges hold all addresses of one
page. A group with an allowed address is allowed, else one with a blocked address
is blocked; without any, the URL is allowed. Relative addresses are resolved as
browsers do, against the page's base element or else its URL.

Defined results: a URL that is NULL or has no ``://`` has an empty host and path,
fits no rule, has no aliases and is allowed; repeated rows are judged alike; a
NULL page names no aliases; other columns are not read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultkit.operators.graph import min_label_components
from vaultkit.session import fixed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A decision, ``allow`` or ``block``, for a host with its subdomains and a path's beginning."""

    verdict: str
    host: str
    path: str


#: Languages of these sites that are left out, but for one host.
RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """The part after the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host_: Column, path_: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The (rule, verdict) of the longest rule that fits, or NULL."""
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    # The last condition that is put in front wins, so rules go from short to long.
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host_ == r.host) | host_.endswith("." + r.host)) & path_.startswith(r.path)
        decided = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(decided)
    return decided


def address(url: Column) -> Column:
    """What names a page: host, path and query, without scheme and fragment; NULL without a host."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), path(url), query))


def _decoded(value: str) -> str:
    """An attribute's value without character references; the ``&region=`` of a query is none, though ``&reg`` is."""
    return re.sub(r"&(#[xX]?[0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*(;|(?![=a-zA-Z0-9])))",
                  lambda m: unescape(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0], value)


def absolute(page: str | None, base: str, named: str) -> str:
    """The URL that an attribute of a page names; ``base`` is the address in its base element, or empty."""
    named = _decoded(named)
    if re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", named):
        return named
    try:
        return urljoin(urljoin(page or "", _decoded(base)), named)
    except ValueError:  # A malformed host.
        return named


@F.pandas_udf(StringType())
def _absolute(page: pd.Series, base: pd.Series, named: pd.Series) -> pd.Series:
    return pd.Series([absolute(*row) for row in zip(page, base, named, strict=True)], dtype=object)


def _named_urls(html: Column) -> Column:
    """Addresses in a page's canonical links and redirects, as written."""
    canonical = F.regexp_extract_all(html, F.lit(r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"), F.lit(1))
    redirect = F.regexp_extract_all(html, F.lit(r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"), F.lit(1))
    return F.concat(canonical, redirect)


def judge(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: id, ``host``, ``path``, ``rule`` (NULL without one) and ``verdict``."""
    named = pages.where(F.col(html_col).rlike("(?i)canonical|http-equiv")).select(
        F.col(url_col).alias("one"), F.regexp_extract(html_col, r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1).alias("base"),
        F.explode(_named_urls(F.col(html_col))).alias("named")).select("one", _absolute("one", "base", "named").alias("two"))
    edges = fixed(named.select("one", "two", address(F.col("one")).alias("src"), address(F.col("two")).alias("dst")).where("src <> dst"))
    decided = longest_rule(host(F.col("url")), path(F.col("url")), rules)["verdict"]
    ends = edges.select(F.col("one").alias("url"), F.col("src").alias("node")).unionByName(edges.select(F.col("two").alias("url"), F.col("dst").alias("node")))
    verdicts = ends.groupBy("node").agg(F.min(decided).alias("verdict"))
    groups = fixed(min_label_components(ends.select("node"), edges))
    # "allow" sorts before "block", so the smallest decision of a group is the one that holds.
    of_group = groups.join(verdicts, "node").groupBy("label").agg(F.min("verdict").alias("shared")).where("shared is not null")
    shared = fixed(groups.join(of_group, "label").select("node", "shared"))
    judged = pages.select(F.col(id_col), F.col(url_col).alias("url_")).select(
        id_col, host(F.col("url_")).alias("host"), path(F.col("url_")).alias("path"), address(F.col("url_")).alias("node"))
    own = longest_rule(F.col("host"), F.col("path"), rules)
    return judged.join(shared, "node", "left").select(
        id_col, "host", "path", own["rule"].alias("rule"), F.coalesce(own["verdict"], "shared", F.lit("allow")).alias("verdict"))
