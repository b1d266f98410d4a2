"""Tables in tables and containers, against a walk over the page's element tree."""

import html as references
import os
import random
import re
from collections import Counter
from html import entities

import pytest
from pyspark.sql import functions as F

import page_model
from compare import rows_of
from podium.functions import html
from podium.operators import html_tables
from podium.plans import entrypoints, ingest

PAGES = "page_id bigint, url string, html string"


def _span(cell, name, most):
    digits = re.match(r"[ \t\n\f\r]*\+?([0-9]+)", cell.attrs.get(name) or "")
    return min(int(digits[1]), most) if digits else 1


def records(root):
    """(table_idx, sibling_idx, row_idx, names, values) of every table below ``root``."""
    out = []
    for index, table in enumerate(page_model.tables(root), 1):
        siblings = [e for e in table.parent.elements() if e.tag == "table"]
        rows, slots = page_model.rows(table), {}
        for y, tr in enumerate(rows):
            last = max(i for i, other in enumerate(rows) if other.parent is tr.parent)
            x = 0
            for cell in page_model.cells(tr):
                while (y, x) in slots:
                    x += 1
                height = _span(cell, "rowspan", 65534) or len(rows)
                width = max(_span(cell, "colspan", 1000), 1)
                for row in range(y, min(y + height, last + 1)):
                    for column in range(x, x + width):
                        slots.setdefault((row, column), cell.text())
                x += width
        columns = range(max((x for _, x in slots), default=-1) + 1)
        grid = [tuple(slots.get((y, x)) for x in columns) for y in range(len(rows))]
        named = bool(rows) and page_model.is_header(rows[0])
        names = grid[0] if named else tuple(f"X{x + 1}" for x in columns)
        out += [(index, siblings.index(table) + 1, i, names, values) for i, values in enumerate(grid[named:], 1)]
    return out


def _made_up_table(rng, depth):
    def cell():
        inner = _made_up_table(rng, depth - 1) if depth and rng.random() < 0.2 else f"<b>t{rng.randrange(99)}</b> &amp; x"
        spans = "".join(f' {n}="{rng.choice(["2", "3", "0", " 2x", "no"])}"' for n in ("colspan", "rowspan") if rng.random() < 0.2)
        tag = rng.choice(["td", "td", "td", "th"])
        return f"<{tag}{spans}>{rng.choice(['', '<div>', '<p>'])}{inner}</{tag}>"

    def row(tag=""):
        return "<tr>" + "".join(f"<th>h{i}</th>" if tag else cell() for i in range(rng.randrange(4))) + "</tr>"

    head = f"<thead>{row('th')}</thead>" if rng.random() < 0.5 else ""
    return f"<table>{head}" + "".join("<tbody>" + "".join(row() for _ in range(rng.randrange(4))) + "</tbody>" for _ in range(rng.randrange(3))) + "</table>"


def test_records_match_the_element_tree(spark):
    rng = random.Random(11)
    pages = []
    for i in range(60):
        parts = [_made_up_table(rng, 2) for _ in range(3)] + ["<div class='a'>", "</div>", "<br>", "<h2>A</h2>", "<!-- <table><tr><td>no</table> -->", "text"]
        rng.shuffle(parts)
        pages.append((i, f"/p{i}", "<body>" + "".join(parts) + "</body>"))
    found = html_tables.html_table_records(spark.createDataFrame(pages, PAGES)).collect()
    got = Counter((*r[:4], tuple(r.names), tuple(r["values"])) for r in found)
    want = Counter((url, *r) for _, url, page in pages for r in records(page_model.parse(re.sub("<!--.*?-->", "", page))))
    assert got == want and len(want) > 300


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_records_of_the_crawl(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pages = {r.url: r.html for r in entrypoints.latest_page_fetch(spark, root).collect()}
    want = sorted((url, *r) for url, page in pages.items() for r in records(page_model.parse(page)))
    got = sorted((*r[:4], tuple(r.names), tuple(r["values"])) for r in entrypoints.html_table_records(spark, root).collect())
    assert got == want


def test_headings_pick_sibling_tables(spark):
    row = '<tr><td><a href="/results/{0}">E{0}, Men</a></td><td>{1}</td><td>AAA</td></tr>'
    header = "<tr><th>Event</th><th>Gold</th><th></th></tr>"
    boxed = f"<h2>Medals</h2><div><table>{header}{row.format(1, 'Not this')}</table></div><table>{header}{row.format(2, 'Ann')}</table>"
    nested = f"<h2>Medals</h2><table>{header}{row.format(3, 'Bo<table><tr><td>x</td></tr></table>')}{row.format(4, 'Cy')}</table>"
    pages = spark.createDataFrame([(1, "/editions/1/sports/AAA", boxed), (2, "/editions/2/sports/AAA", nested)], PAGES)
    found = ingest.extract_event_medals(html_tables.page_tables(pages)).where("medal = 'Gold'").select("edition_id", "result_id", "participant", "country")
    assert rows_of(found) == Counter([(1, 2, "Ann", "AAA"), (2, 3, "Bo", "AAA"), (2, 3, "x", "AAA"), (2, 4, "Cy", "AAA")])


def test_index_tables_are_told_by_their_place_among_siblings(spark):
    def table(edition):
        return f'<table><tr><td><a href="/editions/{edition}">x</a></td><td>1990</td><td>C</td><td></td><td>Games</td><td></td></tr></table>'

    page = f"{table(1)}<div>{table(2)}</div><section><p>text{table(3)}</section>{table(4)}"
    pages = spark.createDataFrame([(1, "/editions?page=1", page)], PAGES)
    found = ingest.extract_editions(html_tables.page_tables(pages)).select("edition_id", "season")
    assert rows_of(found) == Counter([(1, "Summer"), (4, "Winter")])


def test_references_follow_html5(spark):
    texts = [f"a &{n} b&{n}x" for n in entities.html5] + [f"&#{c}; &#{c}z &#x{c:x};" for c in range(301)]
    texts += ["&#xD800;&#1114112;&#99999999999999999999999;&#x1F600;&#xFFFE;&#;&#x;&", "&eacute x &notit; &notin; &nosuch;"]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    cell = F.concat(F.lit("<table><tr><td>|"), "t", F.lit("|</td></tr></table>"))
    pages = table.select(F.monotonically_increasing_id().alias("page_id"), F.col("t").alias("url"), cell.alias("html"))
    assert all(r.d == references.unescape(r.t) for r in table.select("t", html.decode_entities(F.col("t")).alias("d")).collect())
    for r in html_tables.html_table_records(pages).collect():
        assert r["values"] == [f"|{references.unescape(r.url)}|"]


def test_attributes_keep_addresses_whole(spark):
    page = '<table><tr><td><a href="/a?x=1&copy=2&amp;y=&eacute;&lt&#39;">t</a></td></tr></table>'
    [row] = html_tables.html_table_rows(spark.createDataFrame([(1, "/p", page)], PAGES)).collect()
    assert row["cells"][0]["links"][0]["href"] == "/a?x=1&copy=2&y=é<'"
