"""Repairs, explanations and the release gate on small tables made up for these tests."""

from collections import Counter

import pytest

from compare import rows_of
from podium.plans import corrections, dominance, entrypoints, ingest, jobs, release
from podium.operators.html_tables import page_tables
from podium.sources import crawl, tables

AWARDS = "edition_id bigint, discipline_id string, result_id bigint, event string, medal string, participant string, country string"


def test_a_code_is_repaired_only_without_doubt(spark):
    published = spark.createDataFrame(
        [(1, "ROW", "AAA", 1, 0), (1, "ROW", "AAA", 1, 0), (1, "ROW", "BBB", 1, 2), (1, "ROW", None, 1, 1)],
        "edition_id bigint, discipline_id string, country string, gold int, silver int",
    ).selectExpr("*", "cast(null as int) bronze")
    rows = [
        (1, "ROW", 7, "Eight", "Gold", "a", "AAA"), (1, "ROW", 7, "Eight", "Gold", "b", "XXX"),  # one confirmed code
        (1, "ROW", 8, "Four", "Gold", "c", "AAA"), (1, "ROW", 8, "Four", "Gold", "d", "BBB"), (1, "ROW", 8, "Four", "Gold", "e", "XXX"),  # two
        (1, "ROW", 9, "Pair", "Silver", "f", "AAA"),  # none
        (1, "ROW", 7, "Eight", "Gold", None, None), (1, "ROW", None, "Eight", "Gold", "g", "XXX"),
    ]
    found = corrections.repair_award_countries(spark.createDataFrame(rows, AWARDS), published)
    assert Counter((r.participant, r.country, r.status) for r in found.collect()) == Counter(
        [("a", "AAA", "confirmed"), ("b", "AAA", "repaired"), ("c", "AAA", "confirmed"), ("d", "BBB", "confirmed"),
         ("e", "XXX", "doubtful"), ("f", "AAA", "doubtful"), (None, None, None), ("g", "XXX", "doubtful")]
    )
    again = corrections.repair_award_countries(found.drop("stored_country", "status"), published)
    assert rows_of(again.drop("stored_country", "status")) == rows_of(found.drop("stored_country", "status"))


def test_explained_parts_add_up(spark, odd_dir):
    rows = entrypoints.explain_medal_mismatches(spark, odd_dir).collect()
    assert rows and all(r.counted == r.published + r.repeated + r.team_members + r.unexplained for r in rows)


def test_effects_add_up_to_the_change_of_share(spark, sf001):
    table = entrypoints.medal_table(spark, sf001).where("year != 0").cache()
    effects = dominance.share_change_drivers(table).groupBy("season").agg({"results_effect": "sum", "programme_effect": "sum"}).collect()
    assert effects
    for season, *parts in effects:
        shares = []
        for period in ("year < 1960", "year >= 1960"):
            rows = table.where(period).where(table.season == season)
            own = rows.where("country = 'USA'").groupBy().sum("total").first()[0] or 0
            shares.append(own / rows.groupBy().sum("total").first()[0])
        assert sum(parts) == pytest.approx(shares[1] - shares[0])


def test_release_gate(spark, odd_dir, tmp_path):
    pages = tables.read_table(spark, odd_dir, "site_pages")
    gate = {r.edition_id: r for r in release.crawl_release_gate(odd_dir, pages, str(tmp_path / "all")).collect()}
    latest = crawl.latest_page_fetch(pages)
    parsed = page_tables(latest).cache()
    urls = {r.url for r in latest.select("url").collect()}
    listed = {r.edition_id for r in ingest.extract_editions(parsed).collect()}
    links = {(r.edition_id, r.discipline_id) for r in ingest.extract_edition_disciplines(parsed).collect() if r.discipline_id is not None}
    winners = {(r.edition_id, r.country) for r in ingest.extract_event_medals(parsed).collect()}
    published = {(r.edition_id, r.country) for r in ingest.extract_medal_summary(parsed).collect() if r.country is not None and (r.total or 0) > 0}
    stored = Counter(r.edition_id for r in tables.read_table(spark, odd_dir, "edition_event_medals").collect())
    assert set(gate) == {r[0] for r in jobs.crawled_editions(latest).collect()}
    for edition, row in gate.items():
        own = [d for e, d in links if e == edition]
        fetched = sum(f"/editions/{edition}/sports/{d}" in urls for d in own)
        missing = sum(e == edition for e, _ in published - winners)
        ready = edition in listed and 0 < len(own) == fetched and not missing
        assert row[1:] == (edition in listed, len(own), fetched, missing, stored[edition], ready)
    # An edition whose discipline page was never fetched is held back, with all its rows.
    ready = next(e for e, r in gate.items() if r.ready)
    lost = next(f"/editions/{e}/sports/{d}" for e, d in sorted(links) if e == ready)
    out = str(tmp_path / "broken")
    broken = {r.edition_id: r for r in release.crawl_release_gate(odd_dir, pages.where(pages.url != lost), out).collect()}
    assert not broken[ready].ready and broken[ready].fetched == broken[ready].linked - 1
    released, kept = (tables.read_table(spark, out, n, schema=None) for n in ("released_awards", "quarantined_awards"))
    assert {r.edition_id for r in released.select("edition_id").distinct().collect()} <= {e for e, r in broken.items() if r.ready}
    assert released.count() + kept.count() == tables.read_table(spark, out, "crawled_awards", schema=None).count()
