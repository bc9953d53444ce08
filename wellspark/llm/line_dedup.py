"""Boilerplate lines removed by how often a site repeats them.

For each site, a line's share is the number of the site's pages that contain
it divided by all pages of the site. Lines whose share exceeds a ratio are
dropped from that site's pages and stay everywhere else. A line on a single
page is never repeated, however few pages the site has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import free_name, map_text, read_table, written
from wellspark.llm.html_text import page_text

RATIO = 0.1
LEAST_PAGES = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _slot(line: Column) -> Column:
    """Lines are compared by the 64-bit hash of their text without surrounding spaces."""
    return F.xxhash64(F.trim(line))


def site_boilerplate(
    pages: DataFrame, site: str, text: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """(site, boilerplate): the hashes of each site's boilerplate lines.

    A list holds less than 1 / ratio times the mean number of lines on the
    site's pages, whatever the number of pages.
    """
    named = pages.select(F.coalesce(pages[site].cast("string"), F.lit("")).alias("site"), pages[text].alias("body"))
    on_page = F.array_distinct(F.transform(F.filter(_lines(F.col("body")), lambda x: F.trim(x) != ""), _slot))
    counts = named.select("site", F.explode(on_page).alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = named.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    frequent = counts.where(F.col("n") >= least_pages).join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(
    pages: DataFrame, site: str, text: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES,
    dropped: str | None = None,
) -> DataFrame:
    """The pages with boilerplate lines removed from their text; no page is removed.

    A NULL text stays NULL, blank lines stay, and pages without a site form a
    site of their own. ``dropped`` names an added column with the number of
    lines removed from a page.
    """
    frequent = written(site_boilerplate(pages, site, text, ratio, least_pages), "boilerplate")
    of, gone = free_name(pages, "_site"), free_name(pages, "_lines")
    frequent = frequent.select(F.col("site").alias(of), F.col("boilerplate").alias(gone))
    joined = pages.join(frequent, F.coalesce(pages[site].cast("string"), F.lit("")) == F.col(of), "left")
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains(gone, _slot(x)) | (F.trim(x) == ""))
    touched = F.col(gone).isNotNull() & F.col(text).isNotNull()
    columns = [F.when(touched, F.array_join(kept, "\n")).otherwise(F.col(text)).alias(c) if c == text else pages[c] for c in pages.columns]
    if dropped:
        columns.append(F.when(touched, F.size(_lines(F.col(text))) - F.size(kept)).otherwise(0).cast("long").alias(dropped))
    return joined.select(columns)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page's text without the lines its host repeats, and how many lines went."""
    host = F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = read_table(spark, folder, "pages").withColumn("host", host)
    texts = map_text(pages, "html", ["page_id", "host"], "text string", lambda: _page_texts)
    return drop_boilerplate(written(texts, "page-texts"), "host", dropped="dropped_lines")


def _page_texts(pages) -> list:
    return [[page_text((html or b"").decode("utf-8", "replace")) for html in pages.to_pylist()]]
