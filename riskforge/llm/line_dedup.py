"""Removing lines that repeat over a site: menus, footers, licence notes.

A line is boilerplate on a site when more than a given share of the site's pages hold it. Frequency is relative to
the site, so that a small site's footer is found and a large site's common phrase is not lost. The share falls with
the number of words in the line: pages often share a short line by chance, but hardly ever a whole sentence.

Sites may be of any size: pages and lines are counted before they are shuffled, lines are looked up by site and line
together, and each document gets only the boilerplate that it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_LINE = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _site_line(site: str | Column, line: Column) -> Column:
    """One key for a line of a site; rows without a site have keys of their own."""
    return F.xxhash64(F.coalesce(site, F.lit("")), F.isnull(site), line)


def _counted_line(line: Column) -> Column:
    """A line's key, and its number of words, where more than ``LONG_LINE`` count as that many."""
    words = F.regexp_count(line, F.lit(r"[^ \t-\r]+"))
    return F.struct(_line_key(line).alias("line"), F.least(F.greatest(words, F.lit(1)), F.lit(LONG_LINE)).alias("words"))


def boilerplate_lines(docs: DataFrame, text: str, site: str, max_share: float, min_pages: int) -> DataFrame:
    """The boilerplate lines of all sites: the key of site and line, and that of the line.

    A line of n words is one if more than ``max_share`` / n^3 of the pages hold it; above ``LONG_LINE`` words the share
    falls no further. Exact copies of a page count as one page.
    """
    pages = docs.where(F.col(text).isNotNull()).groupBy(F.col(site).alias("site"), F.xxhash64(text).alias("page"))
    pages = pages.agg(F.first(F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""), _counted_line))).alias("lines"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counted = pages.select("site", F.inline("lines")).groupBy("site", "line", "words").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    frequent = counted.alias("c").join(totals.alias("t"), F.expr("c.site <=> t.site")).select("c.*", "pages")
    common = frequent.where(F.col("n") * F.pow("words", F.lit(3)) > max_share * F.col("pages"))
    return common.select(_site_line(F.col("site"), F.col("line")).alias("site_line"), "line").distinct()


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", key: str = "doc_id", max_share: float = 0.1, min_pages: int = 5) -> DataFrame:
    """Takes the boilerplate lines out of every text; all columns and rows stay.

    A line goes if at least ``min_pages`` pages hold it, and more than a share of its site's pages that is ``max_share``
    for one word and falls to less than a hundredth of that for a sentence; white space around it doesn't count. A page
    made of such lines only is left as it is, as they are then its content. Rows without a site form a site of their own.
    Null texts stay null. ``key`` only spreads the rows; it may be null or repeated.
    """
    row = F.xxhash64(key, site, text).alias("_row")
    held = docs.select(row, F.col(site).alias("_site"), F.explode(F.array_distinct(F.transform(_lines(F.col(text)), _line_key))).alias("_line"))
    common = boilerplate_lines(docs, text, site, max_share, min_pages)
    found = held.select("_row", _site_line(F.col("_site"), F.col("_line")).alias("site_line")).join(common, "site_line")
    hits = found.groupBy("_row").agg(F.collect_set("line").alias("_hits"))
    own = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains("_hits", _line_key(x)))
    left = F.array_join(own, "\n")
    cleaned = F.when(F.col("_hits").isNotNull() & (F.trim(F.translate(left, "\n", " ")) != ""), left).otherwise(F.col(text))
    joined = docs.select("*", row).join(hits, "_row", "left")
    return joined.select(*[(cleaned if c == text else F.col(c)).alias(c) for c in docs.columns])
