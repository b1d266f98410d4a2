"""Decides which crawled editions are complete enough to replace stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.html_tables import page_tables
from podium.plans import ingest
from podium.plans.corrections import AWARD
from podium.plans.jobs import crawled_editions
from podium.sources import crawl
from podium.sources.tables import read_table, write_table


def release_gate(parsed: DataFrame, crawled: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per crawled edition with what speaks for and against releasing it.

    ``parsed`` holds the current pages' tables, ``crawled`` the award rows read from
    them and ``stored`` the award rows that a merge would replace.  An edition is
    ``ready`` when an index page lists it, all disciplines that its page links were
    fetched, and every country with published medals has winners.
    """
    def number(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("edition_id").agg(F.count(F.lit(1)).alias(name))

    listed = ingest.extract_editions(parsed).select("edition_id").distinct().withColumn("listed", F.lit(True))
    links = ingest.extract_edition_disciplines(parsed).select("edition_id", "discipline_id").dropna().distinct()
    links = links.withColumn("url", crawl.discipline_url(F.col("edition_id"), F.col("discipline_id")))
    winners = crawled.select("edition_id", "country").distinct()
    published = ingest.extract_medal_summary(parsed).where("total > 0").select("edition_id", "country").dropna().distinct()
    counts = {
        "linked": links,
        "fetched": links.join(parsed.select("url"), "url", "left_semi"),
        "missing_countries": published.join(winners, ["edition_id", "country"], "left_anti"),
        "stored": stored,
    }
    found = crawled_editions(parsed).join(listed, "edition_id", "left")
    for name, rows in counts.items():
        found = found.join(number(rows, name), "edition_id", "left")
    ready = F.col("listed") & (F.col("linked") > 0) & (F.col("fetched") == F.col("linked")) & (F.col("missing_countries") == 0)
    return found.fillna(False, ["listed"]).fillna(0, list(counts)).select("edition_id", "listed", *counts, ready.alias("ready"))


def crawl_release_gate(raw_root: str, site_pages: DataFrame, out_root: str) -> DataFrame:
    """Judge every crawled edition and part the crawl's award rows accordingly; returns the judgements.

    Writes ``released_awards`` for editions that are ready and ``quarantined_awards``
    for all others, so that together they hold every row of the crawl.  The stored
    raw tables stay as they are.
    """
    stored = read_table(site_pages.sparkSession, raw_root, "edition_event_medals")
    parsed = write_table(page_tables(crawl.latest_page_fetch(site_pages)), out_root, "crawl_page_tables")
    crawled = write_table(ingest.extract_event_medals(parsed).select(AWARD), out_root, "crawled_awards")
    gate = write_table(release_gate(parsed, crawled, stored), out_root, "release_gate")
    ready = gate.where("ready").select("edition_id")
    write_table(crawled.join(ready, "edition_id", "left_semi"), out_root, "released_awards")
    write_table(crawled.join(ready, "edition_id", "left_anti"), out_root, "quarantined_awards")
    return gate
