"""Whole jobs: what they write, resuming, reruns and merging."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import page_model
from compare import rows_of
from podium.operators.html_tables import page_tables
from podium.plans import curate, ingest, jobs, reconcile, reports
from podium.sources import crawl, tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def site_pages(spark, root):
    return tables.read_table(spark, root, "site_pages")


def _versions(spark, out, name):
    return spark.read.parquet(f"{out}/{name}/_versions").count()


def test_acquire_writes_each_extractor_and_resumes(spark, site_pages, tmp_path):
    out = str(tmp_path / "raw")
    key = jobs.crawl_fingerprint(site_pages)
    parsed = page_tables(crawl.latest_page_fetch(site_pages))
    # A run that stopped after its first two tables.
    tables.write_table(ingest.extract_disciplines(parsed), out, "disciplines", run_key=key)
    tables.write_table(ingest.extract_countries(parsed), out, "countries", run_key=key)
    report = {r["table"]: r["rows"] for r in jobs.acquire_raw_layer(site_pages, out).collect()}
    assert _versions(spark, out, "disciplines") == 1
    assert _versions(spark, out, "countries") == 1
    expected = {
        "disciplines": ingest.extract_disciplines(parsed),
        "editions": ingest.enriched_editions(parsed),
        "edition_event_medals": ingest.extract_event_medals(parsed),
        "edition_events": ingest.extract_events(parsed),
    }
    for name, df in expected.items():
        stored = tables.read_table(spark, out, name, schema=df.schema)
        assert rows_of(stored) == rows_of(df), name
        assert report[name] == df.count()
    assert set(report) == set(jobs.RAW_ORDER)
    # Rerunning on the same crawl rewrites nothing.
    jobs.acquire_raw_layer(site_pages, out)
    assert all(_versions(spark, out, n) == 1 for n in jobs.RAW_ORDER)


def test_acquire_failure_in_one_table_keeps_the_others(spark, site_pages, tmp_path, monkeypatch):
    out = str(tmp_path / "raw")
    real = ingest.extract_events

    def broken(parsed):
        raise RuntimeError("extractor failed")

    monkeypatch.setattr(ingest, "extract_events", broken)
    with pytest.raises(RuntimeError, match="extractor failed"):
        jobs.acquire_raw_layer(site_pages, out)
    published = [n for n in jobs.RAW_ORDER if n != "edition_events"]
    assert all(_versions(spark, out, n) == 1 for n in published)
    monkeypatch.setattr(ingest, "extract_events", real)
    jobs.acquire_raw_layer(site_pages, out)
    assert all(_versions(spark, out, n) == 1 for n in jobs.RAW_ORDER)
    parsed = page_tables(crawl.latest_page_fetch(site_pages))
    want = ingest.extract_events(parsed)
    assert rows_of(tables.read_table(spark, out, "edition_events", schema=want.schema)) == rows_of(want)


def test_validate_reports_each_check(spark, root, tmp_path):
    out = str(tmp_path / "checks")
    counts = {r["check"]: r["mismatches"] for r in jobs.validate_raw_layer(root, out, spark).collect()}
    ed = tables.read_table(spark, root, "editions")
    assert counts["check_discipline_counts"] == reconcile.check_discipline_counts(
        tables.read_table(spark, root, "edition_disciplines"), ed
    ).count()
    assert counts["check_medal_totals"] == tables.read_table(spark, out, "check_medal_totals").count()


def test_curated_tables_replace_only_themselves(spark, root, tmp_path):
    out = str(tmp_path / "curated")
    other = spark.createDataFrame([(1, "kept")], "id int, note string")
    tables.write_table(other, out, "notes")
    first = jobs.build_curated_tables(root, out, spark)
    second = jobs.build_curated_tables(root, out, spark)
    want = curate.medal_table(
        curate.medal_details(
            tables.read_table(spark, root, "edition_event_medals"),
            tables.read_table(spark, root, "editions"),
            tables.read_table(spark, root, "disciplines"),
        )
    )
    assert rows_of(second) == rows_of(want) == rows_of(first)
    assert _versions(spark, out, "medal_table") == 2
    assert rows_of(tables.read_table(spark, out, "notes", schema=other.schema)) == Counter({(1, "kept"): 1})


def test_country_report_reads_curated_tables(spark, root, tmp_path):
    curated, out = str(tmp_path / "curated"), str(tmp_path / "reports")
    table = jobs.build_curated_tables(root, curated, spark)
    got = jobs.country_performance_report(curated, out, spark, "USA")
    assert rows_of(got) == rows_of(reports.country_standings(table, "USA"))
    for name in jobs.COUNTRY_REPORTS:
        assert _versions(spark, out, name) == 1


def test_refresh_all_restarts_from_missing_stage(spark, site_pages, tmp_path):
    out = str(tmp_path / "refresh")
    key = jobs.crawl_fingerprint(site_pages)
    jobs.acquire_raw_layer(site_pages, f"{out}/raw", key)
    got = jobs.refresh_all(site_pages, out)
    raw_root = f"{out}/raw"
    want = reports.country_standings(
        curate.medal_table(
            curate.medal_details(
                tables.read_table(spark, raw_root, "edition_event_medals"),
                tables.read_table(spark, raw_root, "editions"),
                tables.read_table(spark, raw_root, "disciplines"),
            )
        ),
        "USA",
    )
    assert rows_of(got) == rows_of(want)
    assert _versions(spark, raw_root, "edition_event_medals") == 1
    jobs.refresh_all(site_pages, out)
    assert _versions(spark, f"{out}/curated", "medal_table") == 1


def test_upsert_replaces_crawled_editions_and_is_idempotent(spark, root, site_pages, tmp_path):
    work = str(tmp_path / "raw")
    for name, schema in jobs.MERGED_TABLES.items():
        tables.write_table(tables.read_table(spark, root, name, schema), work, name)
    first = rows_of(jobs.upsert_crawl_into_raw(work, site_pages, work)["edition_event_medals"])
    second = rows_of(jobs.upsert_crawl_into_raw(work, site_pages, work)["edition_event_medals"])
    assert first == second
    latest = crawl.latest_page_fetch(site_pages)
    crawled = {r[0] for r in jobs.crawled_editions(latest).collect()}
    stored = rows_of(tables.read_table(spark, root, "edition_event_medals"))
    fresh = rows_of(ingest.extract_event_medals(page_tables(latest)).drop("gender"))
    want = Counter({r: n for r, n in stored.items() if r[0] is None or r[0] not in crawled})
    want.update({r: n for r, n in fresh.items() if r[0] in crawled})
    assert first == want


def test_crawl_changes_match_brute_force(spark, root, site_pages):
    t = pq.read_table(os.path.join(root, "site_pages.parquet")).to_pydict()
    latest = page_model.latest_pages(zip(t["page_id"], t["url"], t["fetched_at"], t["status"], t["html"]))
    crawled = {int(u.split("/")[2]) for u in latest if page_model.re.fullmatch(r"/editions/[0-9]+", u)}
    s = pq.read_table(os.path.join(root, "edition_event_medals.parquet")).to_pydict()
    stored = Counter((e, c) for e, c in zip(s["edition_id"], s["country"]) if e in crawled)
    held = {e for e, _ in stored}
    fresh = Counter((r[0], r[6]) for r in page_model.extract_all(latest)["event_medals"] if r[0] in held)
    want = Counter()
    for k in set(stored) | set(fresh):
        if stored[k] != fresh[k]:
            want[(k[0], k[1], stored[k], fresh[k])] += 1
    got = rows_of(jobs.crawl_changes_vs_raw(tables.read_table(spark, root, "edition_event_medals"), site_pages))
    assert got == want


def test_orphan_awards_are_written(spark, root, tmp_path):
    out = str(tmp_path / "q")
    got = jobs.orphan_awards(
        tables.read_table(spark, root, "edition_event_medals"), tables.read_table(spark, root, "editions"), out
    )
    editions = {r[0] for r in tables.read_table(spark, root, "editions").select("edition_id").collect()}
    awards = tables.read_table(spark, root, "edition_event_medals")
    want = Counter(r for r in rows_of(awards).elements() if r[0] is None or r[0] not in editions)
    assert rows_of(got) == want
    assert _versions(spark, out, "orphan_awards") == 1
