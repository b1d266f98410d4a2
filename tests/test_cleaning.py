"""Cleaning and diagnosing the raw layer, and refreshing a layer in use."""

from collections import Counter

import pytest

from compare import rows_of
from podium.plans import awards, curate, history, jobs
from podium.sources import crawl, tables

# All rows in this file are made up.
AWARDS = "edition_id bigint, discipline_id string, result_id bigint, event string, medal string, participant string, country string"


def test_head_to_head_turns_round(spark, odd_dir):
    table = tables.read_table(spark, odd_dir, "edition_event_medals")
    usa = {r.rival: r for r in awards.head_to_head(table, "USA").collect()}
    rival = max(usa, key=lambda c: usa[c].events)
    back = {r.rival: r for r in awards.head_to_head(table, rival).collect()}["USA"]
    assert (back.events, back.ahead, back.behind, back.level) == (usa[rival].events, usa[rival].behind, usa[rival].ahead, usa[rival].level)
    assert all(r.events == r.ahead + r.behind + r.level for r in usa.values())


def test_a_dropped_event_is_told_from_a_dropped_discipline(spark):
    editions = spark.createDataFrame(
        [(1, 1990, "Summer"), (1, 1990, "Winter"), (2, 1994, "Summer"), (3, 1998, "Summer"), (4, None, "Summer")],
        "edition_id bigint, year int, season string",
    )
    events = [(1, "AAA", "Sprint"), (1, "AAA", "Relay"), (2, "AAA", "Relay"), (2, "AAA", "Relay"), (2, None, "X"), (3, None, "Y"), (4, "AAA", "Late"), (3, "BBB", None)]
    found = history.event_program_history(spark.createDataFrame(events, "edition_id bigint, discipline_id string, event string"), editions)
    assert rows_of(found) == Counter(
        [
            ("Summer", "AAA", "Sprint", 1990, 1990, 1, True),
            ("Summer", "AAA", "Relay", 1990, 1994, 2, False),  # the discipline ended with it
            ("Winter", "AAA", "Sprint", 1990, 1990, 1, False),
            ("Winter", "AAA", "Relay", 1990, 1990, 1, False),
            ("Summer", None, "X", 1994, 1994, 1, True),
            ("Summer", None, "Y", 1998, 1998, 1, False),
            ("Summer", "BBB", None, 1998, 1998, 1, False),
        ]
    )


@pytest.mark.parametrize("with_pages", [True, False])
def test_incremental_refresh(spark, odd_dir, tmp_path, with_pages):
    pages = tables.read_table(spark, odd_dir, "site_pages")
    if not with_pages:
        pages = pages.filter("url NOT RLIKE '^/editions/[0-9]+$'")
    out = str(tmp_path / "layer")
    first = rows_of(jobs.incremental_refresh(odd_dir, pages, out))
    stored = [tables.read_table(spark, odd_dir, n) for n in ("edition_event_medals", "editions", "disciplines")]
    merged = [tables.read_table(spark, f"{out}/raw", n) for n in ("edition_event_medals", "editions", "disciplines")]
    crawled = {r[0] for r in jobs.crawled_editions(crawl.latest_page_fetch(pages)).collect()}
    assert bool(crawled) == with_pages
    for before, after in zip(stored[:2], merged[:2], strict=True):
        kept = Counter(r for r in rows_of(before.select("edition_id", "discipline_id" if "discipline_id" in before.columns else "year")).elements() if r[0] not in crawled)
        now = rows_of(after.select("edition_id", "discipline_id" if "discipline_id" in after.columns else "year"))
        assert Counter(r for r in now.elements() if r[0] not in crawled) == kept
    assert first == rows_of(curate.medal_table(curate.medal_details(*merged)))
    if not with_pages:
        assert first == rows_of(curate.medal_table(curate.medal_details(*stored)))
    # Merging the same crawl into the merged layer changes nothing.
    assert rows_of(jobs.incremental_refresh(f"{out}/raw", pages, out)) == first
