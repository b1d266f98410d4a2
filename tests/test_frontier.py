"""Pages to visit, their current HTML, and those never fetched, against plain Python."""

import os

import pytest

from podium.plans import entrypoints, jobs
from podium.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frontier_lookup_and_missing_pages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = set()
    for r in entrypoints.extract_editions(spark, root).collect():
        if r.edition_id is not None:
            expected.add((f"/editions/{r.edition_id}", r.edition_id, None))
    for r in entrypoints.extract_edition_disciplines(spark, root).collect():
        if r.edition_id is not None and r.discipline_id is not None:
            expected.add((f"/editions/{r.edition_id}/sports/{r.discipline_id}", r.edition_id, r.discipline_id))
    frontier = [tuple(r) for r in entrypoints.page_frontier(spark, root).collect()]
    assert len(frontier) == len(expected) and set(frontier) == expected

    newest = {}
    for r in tables.read_table(spark, root, "site_pages").collect():
        if r.status == 200 and r.html is not None and r.url is not None:
            newest[r.url] = max(newest.get(r.url, (r.fetched_at, r.page_id, r.html)), (r.fetched_at, r.page_id, r.html))
    lookup = {tuple(r) for r in entrypoints.page_lookup(spark, root).collect()}
    assert lookup == {(*page, *newest.get(page[0], (None, None, None))[1:]) for page in expected}
    missing = [tuple(r) for r in entrypoints.missing_pages(spark, root).collect()]
    assert len(missing) == len(set(missing)) and set(missing) == {page for page in expected if page[0] not in newest}


def test_changed_page_body_is_read_again(spark, data_dir, tmp_path):
    pages = tables.read_table(spark, os.path.join(data_dir, "sf0.001"), "site_pages")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    pages.write.parquet(f"{source}/site_pages.parquet")
    first = {r["table"]: r["rows"] for r in jobs.acquire_raw_layer(tables.read_table(spark, source, "site_pages"), out).collect()}
    assert first["disciplines"] > 0
    changed = pages.selectExpr("page_id", "url", "fetched_at", "status", "if(url = '/sports', '<p>', html) AS html")
    changed.write.mode("overwrite").parquet(f"{source}/site_pages.parquet")
    spark.catalog.refreshByPath(source)
    again = {r["table"]: r["rows"] for r in jobs.acquire_raw_layer(tables.read_table(spark, source, "site_pages"), out).collect()}
    assert again["disciplines"] == 0 and again["editions"] == first["editions"]
