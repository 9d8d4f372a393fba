"""URL filtering with rules that are found by their rarest word.

Every rule is a regular expression with some literal words that a fitting
URL must contain. Rules are indexed by the one of these words that the fewest
URLs have; a URL's own words fetch its candidate rules, and only their
expressions run.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import packed, unpacked

SEPARATORS = "[^a-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in ``host + path``; a fitting URL has all ``words`` in lower case."""

    rule: str
    verdict: str
    pattern: str
    words: list[str]
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and every path below one, such as ``example.com/en/``.

    Site rules rank above pattern rules, longer ones above shorter ones.
    """
    host, _, path = site.partition("/")
    # A path's last word may go on in the URL, so only those before it are sure to be there.
    words = re.split(SEPARATORS, host.lower()) + re.split(SEPARATORS, path.lower())[:-1]
    return UrlRule(site, verdict, f"^([^/]*\\.)?{re.escape(host)}/{re.escape(path)}",
                   [w for w in words if w], 1000 + len(site))


def word_rule(name: str, words: list[str], verdict: str = "block") -> UrlRule:
    """A rule for URLs whose host has ``words`` in this order, as in ``cheap-pills``."""
    pattern = "^([^/]*[^a-z0-9/])?" + "[^a-z0-9/]+".join(words) + "([^a-z0-9]|$)"
    return UrlRule(name, verdict, pattern, list(words), len(name))


def url_parts(url):
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return (F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                       F.lit("")), F.coalesce(path, F.lit("")))


def rule_index(spark: SparkSession, rules: list[UrlRule], url_words: DataFrame) -> DataFrame:
    """The rules, each with the one of its words that the fewest URLs have (``word``)."""
    table = spark.createDataFrame(rules, "rule string, verdict string, pattern string, "
                                         "words array<string>, rank int")
    words = table.select("rule", F.explode("words").alias("word"))
    often = url_words.join(words.select("word").distinct(), "word").groupBy("word").count()
    rarest = (words.join(often, "word", "left")
              .groupBy("rule").agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    return table.join(rarest, "rule").drop("words")


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every row.

    Of the rules that fit, the one with the highest rank decides, then the
    first by name; without one ``rule`` is NULL and the verdict is
    ``default``. A URL that is NULL or has no ``://`` has an empty host and
    path and fits no rule. Equal URLs are judged once. The new columns
    replace columns of these names.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.where(F.col("url").isNotNull()).select("url").distinct() \
        .select("url", F.concat(host, path).alias("place"))
    words = urls.select("url", "place", F.explode(F.array_distinct(
        F.split(F.lower("place"), SEPARATORS))).alias("word")).where("word != ''")
    index = rule_index(pages.sparkSession, rules, words)
    order = F.struct("rank", "rule")
    found = (words.join(index, "word").where("place rlike pattern")
             .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), order).alias("by")))
    host, path = url_parts(F.col("row.url"))
    both = packed(pages, url=F.col("url")).join(found, "url", "left")
    return unpacked(both.select("row", host.alias("host"), path.alias("path"), F.col("by.rule").alias("rule"),
                                F.coalesce("by.verdict", F.lit(default)).alias("verdict")),
                    ["host", "path", "rule", "verdict"])
