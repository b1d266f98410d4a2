"""One function per result table, each taking a session and the folder that
holds the stored tables (``<root>/<name>.parquet``).

These are the functions a scheduler or notebook calls.  Each reads only the
tables it needs, with their declared schemas, and returns the lazy result;
jobs that must leave tables behind write them under the session's shared
checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import DEFAULT_FOCUS_COUNTRY
from podium.operators import html_tables
from podium.plans import awards, corrections, curate, dominance, forecast, history, ingest, jobs, quality, reconcile, release, reports
from podium.sources import crawl
from podium.sources.tables import read_table
from podium.sources.workspace import job_dir, stream_dir
from podium.streaming import crawl_stream


def _medals(spark: SparkSession, root: str) -> DataFrame:
    return curate.medal_details(
        read_table(spark, root, "edition_event_medals"),
        read_table(spark, root, "editions"),
        read_table(spark, root, "disciplines"),
    )


def _medal_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows that every medal-table report aggregates (see :func:`curate.medal_counts`)."""
    return curate.medal_counts(
        read_table(spark, root, "edition_event_medals"),
        read_table(spark, root, "editions"),
        read_table(spark, root, "disciplines"),
    )


# Curated tables -------------------------------------------------------------


def medal_details(spark: SparkSession, root: str) -> DataFrame:
    return _medals(spark, root)


def medal_table(spark: SparkSession, root: str) -> DataFrame:
    rows = _medal_table(spark, root)
    return rows.groupBy(*curate.MEDAL_TABLE_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("gold", "silver", "bronze", "total", "weighted")]
    )


# Standings and shares -------------------------------------------------------


def edition_standings(spark: SparkSession, root: str) -> DataFrame:
    return reports.edition_standings(_medal_table(spark, root))


def country_standings(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.country_standings(_medal_table(spark, root), country)


def all_country_standings(spark: SparkSession, root: str) -> DataFrame:
    return reports.all_country_standings(_medal_table(spark, root))


def country_edition_share(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.country_edition_share(_medal_table(spark, root), country)


def country_discipline_totals(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.country_discipline_totals(_medal_table(spark, root), country)


def country_discipline_share(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.country_discipline_share(_medal_table(spark, root), country)


def weakest_disciplines(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.weakest_disciplines(_medal_table(spark, root), country)


def edition_winners(spark: SparkSession, root: str) -> DataFrame:
    return reports.edition_winners(_medal_table(spark, root))


def lineage_group_standings(spark: SparkSession, root: str) -> DataFrame:
    return reports.lineage_group_standings(_medal_table(spark, root))


def country_medal_totals_all_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_medal_totals_all_time(_medal_table(spark, root))


def gender_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.gender_performance(_medal_table(spark, root))


def gender_discipline_strength(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.gender_discipline_strength(_medal_table(spark, root), country)


def country_event_share(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    return reports.country_event_share(_medals(spark, root), country)


def dominance_shift(
    spark: SparkSession,
    root: str,
    country: str = DEFAULT_FOCUS_COUNTRY,
    split_year: int = 1960,
) -> DataFrame:
    return reports.dominance_shift(_medal_table(spark, root), country, split_year)


# History ----------------------------------------------------------------------


def cumulative_country_medals(spark: SparkSession, root: str) -> DataFrame:
    return history.cumulative_country_medals(_medal_table(spark, root))


def country_first_medal(spark: SparkSession, root: str) -> DataFrame:
    return history.country_first_medal(_medal_table(spark, root))


def discipline_medal_history(spark: SparkSession, root: str) -> DataFrame:
    return history.discipline_medal_history(_medals(spark, root))


def participant_medal_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.participant_medal_counts(_medals(spark, root))


def discipline_dominance_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return history.discipline_dominance_by_decade(_medal_table(spark, root))


def longest_medal_streaks(spark: SparkSession, root: str) -> DataFrame:
    return history.longest_medal_streaks(_medal_table(spark, root))


def longest_medal_droughts(spark: SparkSession, root: str) -> DataFrame:
    return history.longest_medal_droughts(_medal_table(spark, root))


# Award-level reports ----------------------------------------------------------


def edition_id_standings(spark: SparkSession, root: str) -> DataFrame:
    return awards.edition_id_standings(read_table(spark, root, "edition_event_medals"))


def edition_country_medals(spark: SparkSession, root: str) -> DataFrame:
    return awards.edition_country_medals(read_table(spark, root, "edition_event_medals"))


def event_podiums(spark: SparkSession, root: str) -> DataFrame:
    return awards.event_podiums(read_table(spark, root, "edition_event_medals"))


def host_country_results(spark: SparkSession, root: str) -> DataFrame:
    return awards.host_country_results(
        read_table(spark, root, "editions"), read_table(spark, root, "edition_event_medals")
    )


def host_advantage(spark: SparkSession, root: str) -> DataFrame:
    return awards.host_advantage(
        read_table(spark, root, "editions"), read_table(spark, root, "edition_event_medals")
    )


def approx_distinct_participants(spark: SparkSession, root: str) -> DataFrame:
    return awards.approx_distinct_participants(read_table(spark, root, "edition_event_medals"))


def approx_country_participants(spark: SparkSession, root: str) -> DataFrame:
    return awards.approx_country_participants(read_table(spark, root, "edition_event_medals"))


# Data quality -----------------------------------------------------------------


def duplicate_award_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_award_rows(read_table(spark, root, "edition_event_medals"))


def unawarded_medals(spark: SparkSession, root: str) -> DataFrame:
    return quality.unawarded_medals(read_table(spark, root, "edition_event_medals"))


def participant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.participant_name_variants(read_table(spark, root, "edition_event_medals"))


def unknown_country_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_country_codes(
        read_table(spark, root, "edition_event_medals"), read_table(spark, root, "countries")
    )


def edition_note_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.edition_note_counts(read_table(spark, root, "editions"))


def off_season_disciplines(spark: SparkSession, root: str) -> DataFrame:
    return quality.off_season_disciplines(
        read_table(spark, root, "edition_disciplines"),
        read_table(spark, root, "editions"),
        read_table(spark, root, "disciplines"),
    )


# Reconciliation ---------------------------------------------------------------


def check_discipline_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_discipline_counts(
        read_table(spark, root, "edition_disciplines"), read_table(spark, root, "editions")
    )


def check_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_event_counts(
        read_table(spark, root, "edition_events"), read_table(spark, root, "editions")
    )


def check_counts_null_safe(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_counts_null_safe(
        read_table(spark, root, "edition_disciplines"),
        read_table(spark, root, "edition_events"),
        read_table(spark, root, "editions"),
    )


def check_medal_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_medal_totals(
        read_table(spark, root, "edition_event_medals"),
        read_table(spark, root, "edition_medal_summary"),
    )


def check_discipline_medal_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.check_discipline_medal_totals(
        read_table(spark, root, "edition_event_medals"),
        read_table(spark, root, "edition_discipline_medal_summary"),
    )


# Crawl and acquisition ----------------------------------------------------------


def _site_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages")


def _current_tables(spark: SparkSession, root: str, url_filter=None) -> DataFrame:
    """Tables of the current version of every crawled page (optionally of some URLs only)."""
    latest = crawl.latest_page_fetch(_site_pages(spark, root))
    if url_filter is not None:
        latest = latest.filter(url_filter(F.col("url")))
    return html_tables.page_tables(latest)


def _index_pages(url):
    return url.startswith("/editions?page=")


def _edition_pages(url):
    return crawl.edition_page_id(url).isNotNull()


def _listing_pages(url):
    return _index_pages(url) | _edition_pages(url)


def _discipline_pages(url):
    return crawl.discipline_page_ids(url)[0].isNotNull()


def latest_page_fetch(spark: SparkSession, root: str) -> DataFrame:
    return crawl.latest_page_fetch(_site_pages(spark, root))


def crawl_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    return crawl.crawl_fetch_report(_site_pages(spark, root))


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return html_tables.html_table_rows(crawl.latest_page_fetch(_site_pages(spark, root)))


def html_table_records(spark: SparkSession, root: str) -> DataFrame:
    return html_tables.html_table_records(crawl.latest_page_fetch(_site_pages(spark, root)))


def extract_disciplines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_disciplines(_current_tables(spark, root, lambda u: u == "/sports"))


def extract_countries(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_countries(_current_tables(spark, root, lambda u: u == "/countries"))


def extract_editions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_editions(_current_tables(spark, root, _index_pages))


def enrich_editions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.enriched_editions(_current_tables(spark, root, _listing_pages))


def extract_edition_disciplines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_edition_disciplines(_current_tables(spark, root, _edition_pages))


def extract_medal_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_medal_summary(_current_tables(spark, root, _edition_pages))


def extract_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_events(_current_tables(spark, root, _discipline_pages))


def extract_discipline_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_discipline_summary(_current_tables(spark, root, _discipline_pages))


def extract_event_medals(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_event_medals(_current_tables(spark, root, _discipline_pages))


def page_frontier(spark: SparkSession, root: str) -> DataFrame:
    return crawl.page_frontier(ingest.linked_pages(_current_tables(spark, root, _listing_pages)))


def page_lookup(spark: SparkSession, root: str) -> DataFrame:
    latest = crawl.latest_page_fetch(_site_pages(spark, root))
    return crawl.page_lookup(page_frontier(spark, root), latest)


# Whole jobs -------------------------------------------------------------------
#
# Jobs write under a stable folder of the session's shared checkpoint folder,
# one per job and input folder, so a restarted job resumes where it stopped.


def acquire_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "acquire_raw_layer", root)
    return jobs.acquire_raw_layer(_site_pages(spark, root), out)


def validate_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    return jobs.validate_raw_layer(root, job_dir(spark, "validate_raw_layer", root), spark)


def build_curated_tables(spark: SparkSession, root: str) -> DataFrame:
    return jobs.build_curated_tables(root, job_dir(spark, "build_curated_tables", root), spark)


def country_performance_report(
    spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY
) -> DataFrame:
    curated = job_dir(spark, "build_curated_tables", root)
    jobs.build_curated_tables(root, curated, spark)
    out = job_dir(spark, "country_performance_report", root)
    return jobs.country_performance_report(curated, out, spark, country)


def refresh_all(spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY) -> DataFrame:
    return jobs.refresh_all(_site_pages(spark, root), job_dir(spark, "refresh_all", root), country)


def orphan_awards(spark: SparkSession, root: str) -> DataFrame:
    return jobs.orphan_awards(
        read_table(spark, root, "edition_event_medals"),
        read_table(spark, root, "editions"),
        job_dir(spark, "orphan_awards", root),
    )


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    return jobs.incremental_refresh(root, _site_pages(spark, root), job_dir(spark, "incremental_refresh", root))


def clean_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    return jobs.clean_raw_layer(root, job_dir(spark, "clean_raw_layer", root), spark)


def diagnose_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    tables = ("edition_disciplines", "edition_events", "edition_event_medals", "edition_discipline_medal_summary")
    return quality.diagnose_pages(*[read_table(spark, root, name) for name in tables])


def head_to_head(spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY) -> DataFrame:
    return awards.head_to_head(read_table(spark, root, "edition_event_medals"), country)


def event_program_history(spark: SparkSession, root: str) -> DataFrame:
    return history.event_program_history(read_table(spark, root, "edition_events"), read_table(spark, root, "editions"))


def medal_share_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.medal_share_forecast(_medal_table(spark, root))


def weight_proof_standings(spark: SparkSession, root: str) -> DataFrame:
    return dominance.weight_proof_standings(_medal_table(spark, root))


def share_change_drivers(spark: SparkSession, root: str, country: str = DEFAULT_FOCUS_COUNTRY) -> DataFrame:
    return dominance.share_change_drivers(_medal_table(spark, root), country)


def explain_medal_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return corrections.explain_medal_mismatches(
        read_table(spark, root, "edition_event_medals"), read_table(spark, root, "edition_medal_summary")
    )


def repair_award_countries(spark: SparkSession, root: str) -> DataFrame:
    return jobs.repair_award_countries(root, job_dir(spark, "repair_award_countries", root), spark)


def crawl_release_gate(spark: SparkSession, root: str) -> DataFrame:
    return release.crawl_release_gate(root, _site_pages(spark, root), job_dir(spark, "crawl_release_gate", root))


def upsert_crawl_into_raw(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "upsert_crawl_into_raw", root)
    merged = jobs.upsert_crawl_into_raw(root, _site_pages(spark, root), out)
    return merged["edition_event_medals"]


def crawl_changes_vs_raw(spark: SparkSession, root: str) -> DataFrame:
    return jobs.crawl_changes_vs_raw(
        read_table(spark, root, "edition_event_medals"), _site_pages(spark, root)
    )


# Streaming ----------------------------------------------------------------------


STREAM_FILES_PER_BATCH = 200


def _stream_source(root: str) -> str:
    # A glob naming the table: the streaming file source wants a folder or a
    # pattern, and the stored crawl may be a single Parquet file.
    return f"{root}/site_pages.parque[t]"


def _run_stream(spark: SparkSession, root: str, job: str, track_medals: bool) -> str:
    out = stream_dir(spark, job, root)
    query = crawl_stream.start(
        crawl_stream.fetch_stream(spark, _stream_source(root), STREAM_FILES_PER_BATCH),
        out,
        f"{out}/_checkpoint",
        track_medals=track_medals,
    )
    query.awaitTermination()
    return out


def crawl_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "crawl_stream_ingest", track_medals=False)
    return crawl_stream.publish_current_awards(spark, out)


def streaming_medal_table(spark: SparkSession, root: str) -> DataFrame:
    out = _run_stream(spark, root, "streaming_medal_table", track_medals=True)
    return read_table(spark, out, "medal_table")


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Edition and edition-discipline pages the crawl must visit but never fetched successfully."""
    return crawl.missing_pages(page_frontier(spark, root), crawl.fetched_urls(_site_pages(spark, root)))
