"""The page extractors against a brute-force reading of every current page."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import page_model
from compare import rows_of
from podium.plans import entrypoints as ep


def _norm_rows(rows):
    return Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def crawl(request, data_dir):
    root = os.path.join(data_dir, request.param)
    t = pq.read_table(os.path.join(root, "site_pages.parquet")).to_pydict()
    pages = zip(t["page_id"], t["url"], t["fetched_at"], t["status"], t["html"])
    latest = page_model.latest_pages(pages)
    return root, latest, page_model.extract_all(latest)


CASES = {
    "extract_disciplines": "disciplines",
    "extract_countries": "countries",
    "extract_editions": "editions",
    "extract_edition_disciplines": "edition_disciplines",
    "extract_medal_summary": "medal_summary",
    "extract_events": "events",
    "extract_discipline_summary": "discipline_summary",
    "extract_event_medals": "event_medals",
}


@pytest.mark.parametrize("query", sorted(CASES))
def test_extractor_matches_page_model(spark, crawl, query):
    root, _, expected = crawl
    got = rows_of(getattr(ep, query)(spark, root))
    want = _norm_rows(expected[CASES[query]])
    assert got == want, (list((want - got).items())[:3], list((got - want).items())[:3])


def test_enrich_editions_matches_page_model(spark, crawl):
    root, _, expected = crawl
    facts = {url: (p, m) for url, p, m in expected["facts"]}
    import re

    def lead(s):
        m = re.match(r"[0-9]+", s) if s is not None else None
        return page_model.to_int(m.group(0)) if m else None

    def spaced(s):
        m = re.search(r" ([0-9]+) ", s) if s is not None else None
        return page_model.to_int(m.group(1)) if m else None

    want = []
    for eid, year, season, city, host, comp, note in expected["editions"]:
        p, m = facts.get(f"/editions/{eid}", (None, None)) if eid is not None else (None, None)
        want.append((eid, year, season, city, host, comp, note, p, m, lead(p), spaced(p), lead(m), spaced(m)))
    got = rows_of(ep.enrich_editions(spark, root))
    assert got == _norm_rows(want)


def test_latest_page_fetch_matches_page_model(spark, crawl):
    root, latest, _ = crawl
    got = Counter((r["url"], r["page_id"]) for r in ep.latest_page_fetch(spark, root).collect())
    assert got == Counter((u, v[0]) for u, v in latest.items())
