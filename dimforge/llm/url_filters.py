"""Block or allow pages by their address, and follow redirects and canonical links to other addresses of a page.

A rule names a host, its subdomains included, and the start of a path.  An address that no rule fits takes
the decision of its aliases: addresses joined by redirects or canonical links, directly or through
others, are connected components of one graph.  A component with a blocked address is blocked, unless
an address in it is explicitly allowed.

All of it is DataFrame functions: texts stay in Spark, and only links between addresses are shuffled repeatedly.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.scratch import stored
from dimforge.operators.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"
# <link rel="canonical" href="..."> and <link href="..." rel="canonical">, in any case and with any quotes.
_REL = r"""\srel\s*=\s*["']?canonical["']?(?=[\s/>])"""
_HREF = r"""(?is)\shref\s*=\s*["']?([^"'\s>]+)"""
_LINK_TAG = rf"(?is)<link(?=\s)(?=[^>]*{_REL})[^>]*>"


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Read a rule such as ``block example.com/en/``."""
        verdict, address = text.split()
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks: {text!r}")
        host, slash, path = address.partition("/")
        return cls(verdict, host.translate(str.maketrans(_UPPER, _LOWER)), slash + path)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Of equally long rules the one with the longer host decides, then the first in the list.  Rules become part
    of the expression, which suits lists of up to some hundreds.
    """
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    kind = "struct<rule:string,verdict:string>"
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest], F.lit(None).cast(kind))


def address(url: Column) -> Column:
    """``url`` without its fragment and with a lower-case scheme and host, so that spellings of one address are equal."""
    head = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    return F.concat(F.translate(head, _UPPER, _LOWER), F.regexp_extract(F.substring(url, F.length(head) + 1, F.length(url)), "^[^#]*", 0))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``from_url`` and ``to_url`` for every page whose ``html`` names another address as its canonical one."""
    href = F.regexp_extract(F.regexp_extract("html", _LINK_TAG, 0), _HREF, 1)
    site = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*", 0)
    scheme = F.regexp_extract("url", "^[^:/?#]+:", 0)
    target = F.when(href.startswith("//"), F.concat(scheme, href)).when(href.startswith("/"), F.concat(site, href)).when(href.contains("://"), href)
    found = pages.where(F.col("url").isNotNull() & F.lower("html").contains("canonical")).select(F.col("url").alias("from_url"), target.alias("to_url"))
    return found.where("to_url IS NOT NULL")


def blocked_aliases(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``alias``: every address joined by ``links`` to a blocked one and to none that is explicitly allowed."""
    edges = links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")).where("a <> b")
    groups = stored(connected_components(edges), "aliases")
    verdict = deciding_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    decided = groups.select("component", verdict.alias("verdict")).where("verdict IS NOT NULL").groupBy("component").agg(F.bool_and(F.col("verdict") == "block").alias("blocked"))
    return groups.join(decided.where("blocked"), "component").select(F.col("node").alias("alias"))


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Decide for every page of ``pages`` (``page_id``, ``url``, ``html``) whether to keep it.

    ``redirects`` has ``from_url`` and ``to_url``.  Returns a row per row: ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, like
    ``example.com/en/``, or null) and ``verdict``, ``allow`` or ``block``: the rule's, else that of the page's aliases, else ``allow``.
    A null url, or one without ``://``, has an empty host and path.  Repeated rows and ids are judged
    row by row, and links with a null are ignored.
    """
    links = canonical_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    blocked = blocked_aliases(links, rules)
    url = F.col("url")
    own = pages.select(F.col("page_id").cast("long"), host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    own = own.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
    joined = own.join(blocked, F.col("address") == F.col("alias"), "left")
    verdict = F.coalesce(F.col("decided.verdict"), F.when(F.col("alias").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return joined.select("page_id", "host", "path", F.col("decided.rule").alias("rule"), verdict.alias("verdict"))
