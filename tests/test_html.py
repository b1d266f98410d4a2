"""The HTML table reader on literal pages with the site's awkward shapes."""

from collections import Counter

import pytest

import page_model
from compare import rows_of
from pyspark.sql import functions as F
from podium.functions import html
from podium.operators import html_tables
from podium.plans import ingest

# Pages written for the test; names, codes and ids are made up.
SPORTS = (
    "<html><head><script>var t = '<table><tr><td>x</td></tr></table>';</script></head><body>"
    "<h1>Sports</h1><table><thead><tr><th>Code</th><th>Name</th><th>Sport</th><th>Season</th><th>Status</th></tr></thead>"
    "<tbody>"
    '<tr><td>AAA</td><td>Alpha &amp; Co</td><td><a href="/sport_groups/S01">One</a></td><td>Summer</td>'
    '<td><span class="glyphicon glyphicon-ok"></span></td></tr>'
    '<tr><td>BBB</td><td> Beta\t</td><td><a href="/other/AB">Two</a></td><td>Winter</td>'
    '<td><span class="glyphicon glyphicon-remove"></span></td></tr>'
    "<tr><td>CCC</td><td>Gamma</td><td>Three</td><td>Summer</td><td></td></tr>"
    "<tr><td>DDD</td><td>Delta"
    "</tbody></table></body></html>"
)

MEDALS = (
    "<html><body><h2>Events</h2><table><tr><th>Event</th><th>Date</th></tr>"
    '<tr><td><a href="/results/11">Relay, Long, Women</a></td><td>1 Aug</td></tr>'
    '<tr><td><a href="/results/12">Open</a></td><td>2 Aug</td></tr>'
    '<tr><td><a href="/results/x">Open,</a></td><td></td></tr>'
    "<tr><td>3 events</td><td></td></tr></table>"
    "<h2>Medals</h2>\n<table>\n  <tr><th>Event</th><th>Gold</th><th></th><th>Silver</th><th></th><th>Bronze</th><th></th></tr>\n"
    '  <tr><td><a href="/results/11">Relay, Long, Women</a></td>'
    "<td>Ann<br>Bo<br>\nCy</td><td>XXA<br>YYB</td>"
    "<td>Dee</td><td></td>"
    "<td>—</td><td>ZZC</td></tr>\n"
    '  <tr><td><a href="/results/12">Open</a></td><td></td><td></td>'
    "<td>Eve &#8212; Fay</td><td>QQA<br>RRB</td></tr>\n"
    "</table></body></html>"
)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "/sports", SPORTS), (2, "/editions/7/sports/ABC", MEDALS), (3, "/editions/8/sports/ABC", None)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def _model(pages_df):
    latest = {r["url"]: (r["page_id"], r["html"]) for r in pages_df.collect() if r["html"] is not None}
    return page_model.extract_all(latest)


def test_disciplines_on_literal_page(spark, pages):
    got = rows_of(ingest.extract_disciplines(html_tables.page_tables(pages)))
    assert got == Counter(
        {
            ("AAA", "Alpha & Co", "One", "Summer", True, "S01"): 1,
            ("BBB", "Beta", "Two", "Winter", False, "/other/AB"): 1,
            ("CCC", "Gamma", "Three", "Summer", None, None): 1,
            ("DDD", "Delta", None, None, None, None): 1,
        }
    )
    assert got == Counter(tuple(r) for r in _model(pages)["disciplines"])


def test_events_and_winners_on_literal_page(spark, pages):
    parsed = html_tables.page_tables(pages)
    events = rows_of(ingest.extract_events(parsed))
    assert events == Counter(
        {
            (7, "ABC", 11, "Relay, Long, Women", "1 Aug", "Women"): 1,
            (7, "ABC", 12, "Open", "2 Aug", "Open"): 1,
            (7, "ABC", None, "Open,", "", ""): 1,
        }
    )
    medals = rows_of(ingest.extract_event_medals(parsed))
    assert medals == Counter(
        {
            (7, "ABC", 11, "Relay, Long, Women", "Gold", "Ann", "XXA", "Women"): 1,
            (7, "ABC", 11, "Relay, Long, Women", "Gold", "Bo", "YYB", "Women"): 1,
            (7, "ABC", 11, "Relay, Long, Women", "Gold", "\nCy", "XXA", "Women"): 1,
            (7, "ABC", 11, "Relay, Long, Women", "Silver", "Dee", None, "Women"): 1,
            (7, "ABC", 11, "Relay, Long, Women", "Bronze", None, None, "Women"): 1,
            (7, "ABC", 12, "Open", "Silver", "Eve — Fay", "QQA", "Open"): 1,
        }
    )
    assert medals == Counter(tuple(r) for r in _model(pages)["event_medals"])


def _values(rows):
    """Cell texts of a table's rows, put on the grid where their positions and spans say."""
    above, out = [], []
    for r in rows:
        own = [(c["column"], c["colspan"], c["text"], c["rowspan"] - 1) for c in r["cells"]]
        filled = {}
        for first, width, text, _ in above + own:
            for k in range(width):
                filled.setdefault(first + k, text)
        out.append([filled.get(j) for j in range(max(filled) + 1)] if filled else [])
        above = [(f, w, t, n - 1) for f, w, t, n in above if n > 1] + [c for c in own if c[3] > 0]
    return out


def test_table_rows_keep_headers_spans_and_order(spark):
    page = (
        "<body><h2>A</h2><h2>B</h2><table><tr><th>h1</th><th colspan=2>h2</th></tr>"
        "<tr><td>x<td>y</td><td>z</td></tr></table><p>between</p><table><tr><td>solo</td></tr></table></body>"
    )
    df = spark.createDataFrame([(1, "/p", page)], "page_id bigint, url string, html string")
    rows = html_tables.html_table_rows(df).orderBy("table_idx", "row_idx").collect()
    assert [(r["table_idx"], r["row_idx"], r["is_header"], *_values([r])) for r in rows] == [
        (1, 1, True, ["h1", "h2", "h2"]),
        (1, 2, False, ["x", "y", "z"]),
        (2, 1, False, ["solo"]),
    ]
    assert rows[0]["anchors"] == ["A", "B"] and rows[2]["anchors"] == []


def _grid_by_hand(rows):
    """Brute-force layout of (text, colspan, rowspan) cells on a table grid."""
    pending, out = [], []
    for cells in rows:
        occupied = {col for col, _, _ in pending}
        placed, pos = [], 0
        for text, colspan, rowspan in cells:
            while pos in occupied:
                pos += 1
            width = min(max(colspan, 1), 1000)
            placed += [(pos + k, text, min(max(rowspan, 1), 65534) - 1) for k in range(width)]
            pos += width
        filled = {}
        for col, text, _ in pending + placed:
            filled.setdefault(col, text)
        out.append([filled.get(j) for j in range(max(filled) + 1)] if filled else [])
        pending = [(c, t, n - 1) for c, t, n in pending if n > 1] + [s for s in placed if s[2] > 0]
    return out


def _cell_html(text, colspan, rowspan):
    attrs = (f' colspan="{colspan}"' if colspan != 1 else "") + (f" rowspan={rowspan}" if rowspan != 1 else "")
    return f"<td{attrs}>{text}</td>"


def test_row_spans_fill_the_rows_below(spark):
    page = (
        "<table><tr><th rowspan=2>Year</th><th colspan=2>Medals</th></tr>"
        "<tr><th>Gold</th><th>Silver</th></tr>"
        '<tr><td rowspan="3">1990</td><td>1</td><td>2</td></tr>'
        "<tr><td>3</td></tr>"
        "<tr><td>5</td><td>6</td><td>7</td></tr>"
        "<tr><td>8</td></tr></table>"
    )
    df = spark.createDataFrame([(1, "/p", page)], "page_id bigint, url string, html string")
    rows = html_tables.html_table_rows(df).orderBy("row_idx").collect()
    assert _values(rows) == [
        ["Year", "Medals", "Medals"],
        ["Year", "Gold", "Silver"],
        ["1990", "1", "2"],
        ["1990", "3"],
        ["1990", "5", "6", "7"],
        ["8"],
    ]


def test_grid_layout_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    pages, want = [], {}
    for page_id in range(40):
        spec = [
            [
                (f"c{page_id}-{i}-{j}", rng.choice([1, 1, 1, 2, 3, 0, -1]), rng.choice([1, 1, 2, 3, 0, 70000]))
                for j in range(rng.randint(0, 4))
            ]
            for i in range(rng.randint(1, 6))
        ]
        html = "<table>" + "".join("<tr>" + "".join(_cell_html(*c) for c in r) + "</tr>" for r in spec) + "</table>"
        pages.append((page_id, f"/p{page_id}", html))
        want[page_id] = _grid_by_hand([[(t, c, r) for t, c, r in row] for row in spec])
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = {}
    for r in html_tables.html_table_rows(df).orderBy("page_id", "row_idx").collect():
        got.setdefault(r["page_id"], []).append(r)
    assert {page_id: _values(rows) for page_id, rows in got.items()} == want


def test_huge_spans_are_kept_as_written(spark):
    page = '<table><tr><td colspan=2000000000 rowspan=99999>a</td><td>b</td></tr><tr><td>c</td></tr></table>'
    df = spark.createDataFrame([(1, "/p", page)], "page_id bigint, url string, html string")
    rows = html_tables.html_table_rows(df).orderBy("row_idx").collect()
    assert [[(c["column"], c["colspan"], c["rowspan"]) for c in r["cells"]] for r in rows] == [
        [(0, 2000000000, 99999), (2000000000, 1, 1)],
        [(2000000000, 1, 1)],
    ]


def test_entities_are_decoded(spark):
    text = "O&apos;Neil &ccaron; &eacute; &#269; &#x10D; &amp;apos; &AMP;lt; &nosuch; &NotEqualTilde; R&D"
    got = spark.createDataFrame([(text,)], "t string").select(html.decode_entities(F.col("t"))).first()[0]
    assert got == "O'Neil č é č č &apos; &lt; &nosuch; ≂̸ R&D"


def test_cells_of_a_row_are_found_once(spark):
    """Each of a cell's three parts is one search; every further mention would search the row again."""
    rows = str(html_tables.table_rows(F.struct(F.lit("").alias("content"))))
    assert rows.count("<(t[dh])") == 3
