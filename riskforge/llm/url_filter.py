"""Allow and block rules for URLs, with a list of blocked URLs behind them.

A blocked Bloom filter of the listed URLs finds the pages that may be listed: each URL sets a few bits of one 64-bit
word, so a look-up reads a single word. Only those pages reach the exact join, which removes the false positives.
All of it is DataFrame expressions.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 16
BITS_SET = 5
BROADCAST_WORDS = 1_000_000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without closing slashes, and the query string if any: one key for all spellings of a page."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^?#]*(\?[^#]+)", 1), F.lit(""))
    return F.concat(F.regexp_replace(url_host(url), r"\Awww\.", ""), F.regexp_replace(url_path(url), r"/+\z", ""), query)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _word(url: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(words))


def _bits(url: Column) -> Column:
    """``BITS_SET`` bits of a 64-bit word, each from six bits of a second hash."""
    mixed = F.xxhash64(url, F.lit(1))
    out = F.lit(0).cast("bigint")
    for k in range(BITS_SET):
        place = F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], url: str = "url", key: str = "page_id") -> DataFrame:
    """A verdict for every page: page_id, host, path, rule and verdict.

    The longest rule that fits decides. Without one (rule is null), a page is blocked if ``listed`` (column ``url``)
    holds its canonical URL, and allowed otherwise. A URL that is null or without ``://`` has an empty host and path
    and is allowed; such rows of the list are ignored. Repeated pages are judged one by one.
    """
    blocked = listed.select(canonical_url(F.col("url")).alias("listed")).where("listed <> ''").distinct()
    words = max(1, math.ceil(blocked.count() * BITS_PER_URL / 64))
    bloom = blocked.groupBy(_word(F.col("listed"), words).alias("word")).agg(F.bit_or(_bits(F.col("listed"))).alias("bits"))
    if words <= BROADCAST_WORDS:
        bloom = F.broadcast(bloom)

    parsed = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), canonical_url(F.col(url)).alias("canonical"))
    ruled = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    looked_up = ruled.withColumn("word", _word(F.col("canonical"), words)).join(bloom, "word", "left")
    wanted = _bits(F.col("canonical"))
    possible = F.col("found").isNull() & F.coalesce(F.col("bits").bitwiseAND(wanted) == wanted, F.lit(False))

    def judged(rows: DataFrame, otherwise: Column) -> DataFrame:
        return rows.select(key, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", otherwise).alias("verdict"))

    hits = looked_up.where(possible).join(blocked.hint("shuffle_hash"), F.col("canonical") == F.col("listed"), "left")
    exact = judged(hits, F.when(F.col("listed").isNotNull(), "block").otherwise("allow"))
    return judged(looked_up.where(~possible), F.lit("allow")).unionByName(exact)
