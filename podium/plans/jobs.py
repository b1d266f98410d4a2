"""Whole jobs: acquisition, validation, curation, reporting, and the full refresh.

Each job writes its tables with :func:`podium.sources.tables.write_table`,
which publishes every table atomically as a new version and tags it with a
``run_key``, a fingerprint of the job's input.  When a job is started again
on the same input it skips every table already published for that key, so a
run that stopped part way resumes from the first missing table without
losing or repeating rows, and a rerun on unchanged input rewrites nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import DEFAULT_FOCUS_COUNTRY, release_key
from podium.operators.html_tables import page_tables
from podium.plans import corrections, curate, ingest, quality, reconcile, reports
from podium.sources import crawl, schemas
from podium.sources.tables import (
    input_fingerprint,
    publish_table,
    published_rows,
    read_table,
    write_table,
)

REPORT_SCHEMA = T.StructType(
    [T.StructField("table", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)
CHECK_SCHEMA = T.StructType(
    [T.StructField("check", T.StringType(), False), T.StructField("mismatches", T.LongType(), False)]
)

# Raw tables in the order the acquisition writes them.
RAW_ORDER = [
    "disciplines",
    "countries",
    "editions",
    "edition_disciplines",
    "edition_medal_summary",
    "edition_events",
    "edition_discipline_medal_summary",
    "edition_event_medals",
]

CHECKS = ["check_discipline_counts", "check_event_counts", "check_medal_totals"]

COUNTRY_REPORTS = [
    "country_standings",
    "country_edition_share",
    "country_discipline_totals",
    "country_discipline_share",
]


def crawl_fingerprint(site_pages: DataFrame) -> str:
    """Fingerprint of a crawl: its fetches, and the files that hold them.

    A changed page changes its file's size or modification time, so page
    bodies are hashed only for a crawl that was not read from files.
    """
    keys = ["page_id", "url", "fetched_at", "status"]
    try:
        stamped = site_pages.select(*keys, "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        digest = input_fingerprint(stamped, stamped.columns)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        digest = input_fingerprint(site_pages, [*keys, "html"])
    return f"crawl-{release_key()}-{digest}"


def _stage(
    spark: SparkSession,
    out_root: str,
    name: str,
    run_key: str | None,
    build: Callable[[], DataFrame],
) -> tuple[DataFrame, int]:
    """Publish ``build()`` as ``name`` unless it is already published for ``run_key``."""
    if run_key is not None:
        rows = published_rows(spark, out_root, name, run_key)
        if rows is not None:
            return read_table(spark, out_root, name, schema=None), rows
    return publish_table(build(), out_root, name, run_key=run_key)


def _stage_all(
    spark: SparkSession,
    out_root: str,
    run_key: str | None,
    builders: dict[str, Callable[[], DataFrame]],
) -> dict[str, tuple[DataFrame, int]]:
    """Publish independent tables side by side: one Spark job per table, submitted together.

    The jobs share the cluster, so small tables do not leave executors idle
    while each waits for its own write and version entry.  A failure stops
    nothing already published; a restart with the same ``run_key`` skips those.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(builders))) as pool:
        futures = {
            name: pool.submit(_stage, spark, out_root, name, run_key, build)
            for name, build in builders.items()
        }
        return {name: future.result() for name, future in futures.items()}


def acquire_raw_layer(
    site_pages: DataFrame, out_root: str, run_key: str | None = None
) -> DataFrame:
    """Crawl to the eight raw tables under ``out_root``; one row per table with its row count.

    The current pages are parsed once into a stored table of page tables,
    which every extractor reads, so no page is parsed twice.  Frontier pages
    the crawl never fetched successfully are written to ``missing_pages``.
    """
    spark = site_pages.sparkSession
    run_key = run_key or crawl_fingerprint(site_pages)
    latest = crawl.latest_page_fetch(site_pages)
    parsed, _ = _stage(spark, out_root, "page_tables", run_key, lambda: page_tables(latest))

    builders: dict[str, Callable[[], DataFrame]] = {
        "disciplines": lambda: ingest.extract_disciplines(parsed),
        "countries": lambda: ingest.extract_countries(parsed),
        "editions": lambda: ingest.enriched_editions(parsed),
        "edition_disciplines": lambda: ingest.extract_edition_disciplines(parsed),
        "edition_medal_summary": lambda: ingest.extract_medal_summary(parsed),
        "edition_events": lambda: ingest.extract_events(parsed),
        "edition_discipline_medal_summary": lambda: ingest.extract_discipline_summary(parsed),
        "edition_event_medals": lambda: ingest.extract_event_medals(parsed),
    }
    staged = _stage_all(spark, out_root, run_key, builders)
    counts = [(name, staged[name][1]) for name in RAW_ORDER]

    def missing() -> DataFrame:
        stored_editions = read_table(spark, out_root, "editions", schema=None)
        stored_pairs = read_table(spark, out_root, "edition_disciplines", schema=None)
        edition_pages = stored_editions.select("edition_id", F.lit(None).cast("string").alias("discipline_id"))
        frontier = crawl.page_frontier(edition_pages.union(stored_pairs.filter(F.col("discipline_id").isNotNull())))
        return crawl.missing_pages(frontier, parsed)

    _stage(spark, out_root, "missing_pages", run_key, missing)
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def validate_raw_layer(raw_root: str, out_root: str, spark: SparkSession, run_key: str | None = None) -> DataFrame:
    """The three reconciliations on the stored raw tables; each check's rows become a report table."""
    raw = {n: read_table(spark, raw_root, n) for n in schemas.RAW_TABLES}
    builders = {
        "check_discipline_counts": lambda: reconcile.check_discipline_counts(
            raw["edition_disciplines"], raw["editions"]
        ),
        "check_event_counts": lambda: reconcile.check_event_counts(
            raw["edition_events"], raw["editions"]
        ),
        "check_medal_totals": lambda: reconcile.check_medal_totals(
            raw["edition_event_medals"], raw["edition_medal_summary"]
        ),
    }
    staged = _stage_all(spark, out_root, run_key, builders)
    return spark.createDataFrame([(name, staged[name][1]) for name in CHECKS], CHECK_SCHEMA)


def build_curated_tables(
    raw_root: str, out_root: str, spark: SparkSession, run_key: str | None = None
) -> DataFrame:
    """Write ``medals`` and ``medal_table`` under ``out_root`` and return the stored medal table.

    The medal table is computed from the stored medals table, not from the
    raw lineage again, and stored in display order (year, season,
    discipline, gender, then total and score descending).  No other table is
    touched.
    """
    medals, _ = _stage(
        spark,
        out_root,
        "medals",
        run_key,
        lambda: curate.medal_details(
            read_table(spark, raw_root, "edition_event_medals"),
            read_table(spark, raw_root, "editions"),
            read_table(spark, raw_root, "disciplines"),
        ),
    )
    table, _ = _stage(
        spark,
        out_root,
        "medal_table",
        run_key,
        lambda: curate.sort_medal_table(curate.medal_table(medals)),
    )
    return table


def country_performance_report(
    curated_root: str,
    out_root: str,
    spark: SparkSession,
    country: str = DEFAULT_FOCUS_COUNTRY,
    run_key: str | None = None,
) -> DataFrame:
    """The four focus-country reports from the stored curated medal table; returns the standings."""
    table = read_table(spark, curated_root, "medal_table")
    builders = {
        "country_standings": lambda: reports.country_standings(table, country),
        "country_edition_share": lambda: reports.country_edition_share(table, country),
        "country_discipline_totals": lambda: reports.country_discipline_totals(table, country),
        "country_discipline_share": lambda: reports.country_discipline_share(table, country),
    }
    key = None if run_key is None else f"{run_key}-{country}"
    return _stage_all(spark, out_root, key, builders)["country_standings"][0]


def refresh_all(
    site_pages: DataFrame, out_root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    """Crawl to raw layer, checks, curated tables and the focus country's reports.

    Every stage writes under ``out_root`` (``raw``, ``checks``, ``curated``,
    ``reports``) with the crawl's fingerprint as run key, so after a failure
    the next run starts again at the first table that is missing.  Check
    mismatches are reported in their tables and do not stop the run.
    """
    spark = site_pages.sparkSession
    run_key = crawl_fingerprint(site_pages)
    raw_root, checks_root = f"{out_root}/raw", f"{out_root}/checks"
    curated_root, reports_root = f"{out_root}/curated", f"{out_root}/reports"
    acquire_raw_layer(site_pages, raw_root, run_key)
    # The checks and the curated tables both read only the raw layer.
    with ThreadPoolExecutor(max_workers=1) as pool:
        checks = pool.submit(validate_raw_layer, raw_root, checks_root, spark, run_key)
        build_curated_tables(raw_root, curated_root, spark, run_key)
        standings = country_performance_report(curated_root, reports_root, spark, country, run_key)
        checks.result()
    return standings


def orphan_awards(awards: DataFrame, editions: DataFrame, out_root: str) -> DataFrame:
    """Quarantine award rows of unknown editions into their own table and return it."""
    return write_table(quality.orphan_awards(awards, editions), out_root, "orphan_awards")


def clean_raw_layer(raw_root: str, out_root: str, spark: SparkSession, run_key: str | None = None) -> DataFrame:
    """Write cleaned awards, events and disciplines under ``out_root``; returns the awards.

    ``rejected_awards`` keeps every award row left out, as stored, with the reason,
    and ``repeated_awards`` says how often each repeated row was stored: together
    with the cleaned table they account for all rows.  The raw tables stay as they are.
    """
    raw = {n: read_table(spark, raw_root, n) for n in ("edition_event_medals", "edition_events", "edition_disciplines", "editions")}
    awards, editions = raw["edition_event_medals"], raw["editions"]
    builders = {
        "edition_event_medals": lambda: quality.clean_awards(awards, editions),
        "rejected_awards": lambda: quality.rejected_awards(awards, editions),
        "repeated_awards": lambda: quality.repeated_awards(awards, editions),
        "edition_events": lambda: quality.clean_listing(raw["edition_events"], editions),
        "edition_disciplines": lambda: quality.clean_listing(raw["edition_disciplines"], editions),
    }
    return _stage_all(spark, out_root, run_key, builders)["edition_event_medals"][0]


def repair_award_countries(raw_root: str, out_root: str, spark: SparkSession, run_key: str | None = None) -> DataFrame:
    """Write the award rows with repaired country codes under ``out_root`` and return them.

    ``doubtful_awards`` lists the rows whose code is neither confirmed nor repaired.
    The raw tables stay as they are.
    """
    names = ("edition_event_medals", "edition_discipline_medal_summary")
    checked = corrections.repair_award_countries(*[read_table(spark, raw_root, n) for n in names])
    builders = {
        "repaired_awards": lambda: checked.drop("status"),
        "doubtful_awards": lambda: checked.where("status = 'doubtful'").drop("status", "stored_country"),
    }
    return _stage_all(spark, out_root, run_key, builders)["repaired_awards"][0]


# Merging a new crawl into the stored raw layer ------------------------------------

# Raw tables replaced edition by edition, with the columns they are stored with.
MERGED_TABLES = {
    "editions": schemas.EDITIONS,
    "edition_disciplines": schemas.EDITION_DISCIPLINES,
    "edition_events": schemas.EDITION_EVENTS,
    "edition_event_medals": schemas.EDITION_EVENT_MEDALS,
    "edition_medal_summary": schemas.EDITION_MEDAL_SUMMARY,
    "edition_discipline_medal_summary": schemas.EDITION_DISCIPLINE_MEDAL_SUMMARY,
}


def crawled_editions(latest: DataFrame) -> DataFrame:
    """Edition ids whose edition page ``/editions/<id>`` is among the current pages."""
    ids = latest.select(crawl.edition_page_id(F.col("url")).alias("edition_id"))
    return ids.filter(F.col("edition_id").isNotNull()).distinct()


def crawl_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """The crawl's version of each edition-keyed raw table."""
    return {
        "editions": ingest.enriched_editions(parsed),
        "edition_disciplines": ingest.extract_edition_disciplines(parsed),
        "edition_events": ingest.extract_events(parsed),
        "edition_event_medals": ingest.extract_event_medals(parsed),
        "edition_medal_summary": ingest.extract_medal_summary(parsed),
        "edition_discipline_medal_summary": ingest.extract_discipline_summary(parsed),
    }


def replace_editions(stored: DataFrame, crawled: DataFrame, editions: DataFrame) -> DataFrame:
    """Stored rows of editions the crawl did not re-publish, plus the crawl's rows of those it did.

    Stored rows with a NULL edition id always stay (an anti join never
    matches NULL).  All stored rows of a crawled edition go, even where the
    crawl lacks some of its pages.  Repeated rows stay on both sides.
    """
    columns = stored.columns
    kept = stored.join(editions, "edition_id", "left_anti")
    fresh = crawled.join(editions, "edition_id", "left_semi").select(*columns)
    return kept.select(*columns).unionByName(fresh)


def upsert_crawl_into_raw(
    raw_root: str, site_pages: DataFrame, out_root: str
) -> dict[str, DataFrame]:
    """Merge the crawl into the raw layer edition by edition; each merged table published atomically.

    Reading the stored tables and publishing the merged ones may use the same
    folder: a published version never overwrites the files it was read from,
    and merging again gives the same tables.
    """
    spark = site_pages.sparkSession
    latest = crawl.latest_page_fetch(site_pages)
    # Parsed once and stored: all six merges read the same page tables.
    parsed = write_table(page_tables(latest), out_root, "crawl_page_tables")
    editions = crawled_editions(parsed)
    fresh = crawl_tables(parsed)

    def merge(name: str) -> DataFrame:
        stored = read_table(spark, raw_root, name, MERGED_TABLES[name])
        return write_table(replace_editions(stored, fresh[name], editions), out_root, name)

    # The six merges are independent jobs, submitted together.
    with ThreadPoolExecutor(max_workers=len(MERGED_TABLES)) as pool:
        futures = {name: pool.submit(merge, name) for name in MERGED_TABLES}
        return {name: future.result() for name, future in futures.items()}


def incremental_refresh(raw_root: str, site_pages: DataFrame, out_root: str) -> DataFrame:
    """Merge the crawl into the raw layer and rebuild the curated tables from the result.

    Writes the merged layer under ``out_root/raw`` and ``medals`` and
    ``medal_table`` under ``out_root/curated``; returns the medal table.  An edition
    counts wholly from the crawl or wholly from the stored tables.  Running again,
    also on the merged layer itself, gives the same tables.
    """
    spark, merged_root = site_pages.sparkSession, f"{out_root}/raw"
    upsert_crawl_into_raw(raw_root, site_pages, merged_root)
    # The crawl doesn't replace these, but the merged layer is complete with them.
    for name in ("disciplines", "countries"):
        write_table(read_table(spark, raw_root, name), merged_root, name)
    return build_curated_tables(merged_root, f"{out_root}/curated", spark)


def crawl_changes_vs_raw(stored_awards: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Per re-published edition and country: stored award rows against the crawl's rows.

    Only editions the crawl re-published and the raw layer already holds are
    compared; a NULL country matches NULL.  Both sides are counted before
    the join, which therefore sees one row per edition and country.
    """
    latest = crawl.latest_page_fetch(site_pages)
    editions = crawled_editions(crawl.fetched_urls(site_pages))
    stored = stored_awards.join(editions, "edition_id", "left_semi")
    held = stored.select("edition_id").distinct()
    fresh = ingest.extract_event_medals(page_tables(latest)).join(held, "edition_id", "left_semi")
    stored_n = stored.groupBy("edition_id", "country").agg(F.count(F.lit(1)).alias("stored"))
    fresh_n = (
        fresh.groupBy("edition_id", "country")
        .agg(F.count(F.lit(1)).alias("crawled"))
        .withColumnsRenamed({"edition_id": "_e", "country": "_c"})
    )
    cond = (F.col("edition_id") == F.col("_e")) & F.col("country").eqNullSafe(F.col("_c"))
    joined = stored_n.join(fresh_n, cond, "full")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        F.coalesce("edition_id", "_e").alias("edition_id"),
        F.when(F.col("edition_id").isNotNull(), F.col("country")).otherwise(F.col("_c")).alias("country"),
        F.coalesce("stored", zero).alias("stored"),
        F.coalesce("crawled", zero).alias("crawled"),
    )
    return out.filter(F.col("stored") != F.col("crawled"))
