"""Views of the page crawl: current pages, crawl health, and the page frontier.

The crawl is an append-only log of fetches (``site_pages``): the same URL
can be fetched many times, fetches fail, and about one in fifty arrives after
a newer fetch of the same URL.  The current version of a page is its newest
successful fetch by ``fetched_at`` (ties by ``page_id``), whatever the order
of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import plain_int_text


def _fetch_order() -> Column:
    """Order of fetches, newest last: by fetch time, then by arrival."""
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def is_success(status: Column | None = None, html: Column | None = None) -> Column:
    """A fetch counts when the server answered 200 and a page body was stored."""
    status = F.col("status") if status is None else status
    html = F.col("html") if html is None else html
    return (status == F.lit(200)) & html.isNotNull()


def latest_page_fetch(site_pages: DataFrame) -> DataFrame:
    """The newest successful fetch of every URL: page_id, url, fetched_at, html.

    One aggregation per URL with ``max_by``: each map task keeps only its
    newest successful fetch of a URL before the shuffle, so a URL fetched
    many times sends one page per task, not every copy.
    """
    ok = site_pages.filter(is_success())
    best = ok.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "html"), _fetch_order()).alias("p")
    )
    return best.select(
        F.col("p.page_id").alias("page_id"),
        "url",
        F.col("p.fetched_at").alias("fetched_at"),
        F.col("p.html").alias("html"),
    )


def crawl_fetch_report(site_pages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per URL: fetches, failures, status of the newest fetch, newest success, late arrivals.

    A fetch is late when an earlier-arriving fetch (smaller page_id) of the
    same URL was made later.  That needs the running maximum of
    ``fetched_at`` in arrival order.  To keep a URL fetched very often from
    landing in one task, arrival order is cut into blocks of ``block_size``
    page ids: the maximum of all earlier blocks comes from a small per-block
    table, and the window inside a block holds at most ``block_size`` rows.
    """
    fetches = site_pages.select(
        "url",
        "page_id",
        "fetched_at",
        "status",
        is_success().alias("ok"),
        F.floor(F.col("page_id") / F.lit(block_size)).alias("_block"),
    )
    block_max = fetches.groupBy("url", "_block").agg(F.max("fetched_at").alias("_bmax"))
    earlier_blocks = block_max.withColumn(
        "_prior",
        F.max("_bmax").over(
            Window.partitionBy("url").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_bmax")
    within = Window.partitionBy("url", "_block").orderBy("page_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = (
        fetches.join(earlier_blocks, ["url", "_block"], "left")
        .withColumn("_before", F.greatest(F.max("fetched_at").over(within), F.col("_prior")))
        .withColumn("_late", F.coalesce(F.col("_before") > F.col("fetched_at"), F.lit(False)))
    )
    return flagged.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.max_by("status", _fetch_order()).alias("last_status"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_success"),
        F.count_if("_late").alias("late"),
    )


EDITION_PAGE = r"^/editions/([0-9]+)$"
DISCIPLINE_PAGE = r"^/editions/([0-9]+)/sports/([^/]+)$"


def edition_page_id(url: Column) -> Column:
    """Edition id of an edition page URL ``/editions/<digits>``, else NULL."""
    return F.when(url.rlike(EDITION_PAGE), F.regexp_extract(url, EDITION_PAGE, 1).try_cast("bigint"))


def discipline_page_ids(url: Column) -> tuple[Column, Column]:
    """Edition and discipline id of ``/editions/<digits>/sports/<id>``, else NULLs."""
    match = url.rlike(DISCIPLINE_PAGE)
    edition = F.when(match, F.regexp_extract(url, DISCIPLINE_PAGE, 1).try_cast("bigint"))
    discipline = F.when(match, F.regexp_extract(url, DISCIPLINE_PAGE, 2))
    return edition, discipline


def edition_url(edition_id: Column) -> Column:
    return F.concat(F.lit("/editions/"), plain_int_text(edition_id))


def discipline_url(edition_id: Column, discipline_id: Column) -> Column:
    return F.concat(edition_url(edition_id), F.lit("/sports/"), discipline_id)


def page_frontier(linked: DataFrame) -> DataFrame:
    """Every page the acquisition must visit, from (edition_id, discipline_id) rows; a NULL discipline is the edition's page."""
    edition, discipline = F.col("edition_id"), F.col("discipline_id")
    url = F.when(discipline.isNull(), edition_url(edition)).otherwise(discipline_url(edition, discipline))
    return linked.filter(edition.isNotNull()).distinct().select(url.alias("url"), "edition_id", "discipline_id")


def page_lookup(frontier: DataFrame, latest: DataFrame) -> DataFrame:
    """Frontier URLs with the current page; NULL page_id and html mark a page never fetched."""
    current = latest.select("url", "page_id", "html")
    return frontier.join(current, "url", "left").select(
        "url", "edition_id", "discipline_id", "page_id", "html"
    )


def fetched_urls(site_pages: DataFrame) -> DataFrame:
    """Every URL that was fetched successfully at least once, without its page."""
    return site_pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select("url").distinct()


def missing_pages(frontier: DataFrame, fetched: DataFrame) -> DataFrame:
    """Frontier URLs that are not among the ``fetched`` ones."""
    return frontier.join(fetched.select("url"), "url", "left_anti").select("url", "edition_id", "discipline_id")


LATEST_PAGE_FETCH_SQL = """
SELECT page_id, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k
  FROM site_pages WHERE status = 200 AND html IS NOT NULL
) WHERE k = 1
"""

CRAWL_FETCH_REPORT_SQL = """
WITH f AS (
  SELECT *, (status <> 200 OR html IS NULL) AS failed,
         max(fetched_at) OVER (PARTITION BY url ORDER BY page_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM site_pages
)
SELECT url, count(*) AS fetches, count(*) FILTER (WHERE failed) AS failures,
       arg_max(status, (fetched_at, page_id)) AS last_status,
       max(fetched_at) FILTER (WHERE NOT failed) AS last_success,
       count(*) FILTER (WHERE before > fetched_at) AS late
FROM f GROUP BY url
"""
