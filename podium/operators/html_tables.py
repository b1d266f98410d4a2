"""Tables of crawled HTML pages, their rows and their cells.

``page_tables`` turns each page into an array of its tables in document
order.  Each table carries its position among the tables of its parent element,
the texts of the ``<h2>`` headings whose first following sibling table it is,
and its raw content.  A table's rows are parsed only when a job asks for
them (:func:`table_rows`): each row becomes an array of cell fragments (tag
name, start-tag attributes, content), and a cell's text, text nodes, links,
image or icon are read from its fragment by the accessors below only where
a job uses them.  Choosing a table is array work on one page's row; the rows
are then exploded so the accessors run as ordinary projections, compiled by
whole-stage code generation.  Everything is Spark's own regular expressions
and higher-order functions, page by page, so the work spreads over as many
tasks as there are page partitions and never leaves the JVM.

To know an element's parent, a page is read as a series of parts while the path
of open elements is kept.  A table without tables inside is one part, as is a
heading, a row or any element that holds only text, so a page of plain tables has
few.  A table inside another is a table of its own; in the outer one its tags get
another name, so that its text and links stay in their cell but its rows don't count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.html import (
    attribute,
    element_pattern,
    extract_all,
    first_tag,
    node_text,
    text_nodes,
    with_plain_references,
    without_non_text,
)

def _whole(tag: str, without: str) -> str:
    """Pattern of an element with no tag inside that ``without`` names."""
    return rf"<{tag}\b[^>]*>[^<]*+(?:<(?!/?(?:{without})\b)[^<]*+)*+</{tag}\s*>"


# The parts of a page: whole elements without structure of their own, single tags, texts.
_PART = "(?is)" + "|".join(
    [_whole("table", "table"), _whole("tr", "table|tr"), _whole("h2", "table|h2"), r"<([a-z][a-z0-9]*)\b[^>]*>[^<]*+</\1\s*>", "<[^>]*>", "[^<]+", "<"]
)
_TABLE_CONTENT = r"(?is)^<table\b[^>]*>(.*?)(?:</table\s*>)?$"
_TABLE_TAG = r"(?i)<(/?)(?=(?:table|caption|colgroup|col|thead|tbody|tfoot|tr|td|th)\b)"
_VOID = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")
# Elements before which an open paragraph ends.
_BLOCK = r"^(?:table|h[1-6]|div|p|ul|ol|dl|pre|form|section|article|aside|header|footer|main|nav|hr|blockquote|center|fieldset|figure|details)$"
# A row's content ends at its end tag, the next row, or the end of its section.
_ROW = element_pattern("tr", r"<tr\b|</t(?:head|body|foot)\s*>")
# A cell: group 1 its tag name, group 2 its attributes, group 3 its content.
_CELL = r"(?is)<(t[dh])\b([^>]*)>(.*?)(?:</t[dh]\s*>|(?=<t[dh]\b)|$)"
_LINK = element_pattern("a", r"<a\b")
_HEADING = r"(?is)^<h2\b[^>]*>(.*)</h2\s*>$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _after(path: Column, opening: Column) -> Column:
    """What follows the last ``opening`` in a path; the whole path without one."""
    return F.call_function("substring_index", path, opening, F.lit(-1))


def _parents(parts: Column) -> Column:
    """For each part of a page, the path of the elements around it, such as ``/body#3;/div#9;``.

    The number is the place of the element's start tag, so a path names one element.
    An end tag closes its element and all inside it, but none around the table or cell it is in.
    """

    def step(acc: Column, part: Column) -> Column:
        name = F.lower(F.regexp_extract(part, r"^</?([A-Za-z][^\s/>]*)", 1))
        path = F.when(
            name.rlike(_BLOCK) & ~part.startswith("</"), F.regexp_replace(acc["path"], r"/p#[0-9]+;$", "")
        ).otherwise(acc["path"])
        opening = F.concat(F.lit("/"), name, F.lit("#"))
        inside = _after(path, opening)
        bounds = F.when(name == "table", "^$").when(name.isin("td", "th", "tr", "tbody", "thead", "tfoot", "caption"), "/table#").otherwise("/(?:table|td|th)#")
        closes = path.contains(opening) & ~F.call_function("rlike", inside, bounds)
        closed = F.when(closes, F.left(path, F.length(path) - F.length(inside) - F.length(opening))).otherwise(path)
        opens = (name != "") & ~name.isin(*_VOID) & ~F.substr(part, F.lit(2)).contains("<")
        opened = F.concat(path, opening, F.size(acc["paths"]).cast("string"), F.lit(";"))
        return F.struct(
            F.when(part.startswith("</"), closed).when(opens, opened).otherwise(path).alias("path"),
            F.concat(acc["paths"], F.array(path)).alias("paths"),
        )

    start = F.struct(F.lit("").alias("path"), F.array().cast("array<string>").alias("paths"))
    return F.aggregate(parts, start, step)["paths"]


def _content(parts: Column, table: Column) -> Column:
    """The markup inside a table, with the tags of tables in it renamed."""
    path = F.concat(table["parent"], F.lit("/table#"), table["place"].cast("string"), F.lit(";"))

    def inner(x: Column) -> Column:
        below = F.substr(x["parent"], F.length(path) + 1)
        nested = below.contains("/table#") | x["part"].rlike(r"(?i)^<table\b")
        return F.when(nested, F.regexp_replace(x["part"], _TABLE_TAG, "<$1x-")).otherwise(x["part"])

    whole = F.substr(table["part"], F.lit(2)).contains("<")
    inside = F.filter(parts, lambda x: x["parent"].startswith(path))
    return F.when(whole, F.regexp_extract(table["part"], _TABLE_CONTENT, 1)).otherwise(F.array_join(F.transform(inside, inner), ""))


def tables_of(html: Column) -> Column:
    """``array<struct<table_idx, sibling_idx, anchors, content>>`` of a page, in document order."""
    # A one-element array names the parts, so that the page is taken apart once.
    found = F.transform(F.array(extract_all(with_plain_references(without_non_text(html)), _PART, 0)), lambda parts: F.zip_with(
        parts, _parents(parts), lambda part, parent: F.struct(part.alias("part"), parent.alias("parent"))
    ))
    placed = F.transform(found, lambda parts: F.transform(parts, lambda x, i: x.withField("place", i)))

    def described(parts: Column) -> Column:
        tables = F.filter(parts, lambda x: x["part"].rlike(r"(?i)^<table\b"))
        headings = F.filter(parts, lambda x: x["part"].rlike(r"(?i)^<h2\b"))

        def table(t: Column, i: Column) -> Column:
            before = F.filter(tables, lambda x: (x["parent"] == t["parent"]) & (x["place"] < t["place"]))
            last = F.coalesce(F.get(before, F.size(before) - 1)["place"], F.lit(-1))
            own = F.filter(headings, lambda h: (h["parent"] == t["parent"]) & (h["place"] > last) & (h["place"] < t["place"]))
            return F.struct(
                (i + 1).alias("table_idx"),
                (F.size(before) + 1).alias("sibling_idx"),
                F.transform(own, lambda h: node_text(text_nodes(F.regexp_extract(h["part"], _HEADING, 1)))).alias("anchors"),
                _content(parts, t).alias("content"),
            )

        return F.transform(tables, table)

    return F.get(F.transform(placed, described), 0)


def page_tables(pages: DataFrame) -> DataFrame:
    """``page_id, url, tables`` for every page; a page without HTML has no tables."""
    return pages.select(
        "page_id",
        "url",
        F.coalesce(tables_of(F.col("html")), F.array()).alias("tables"),
    )


def table_after(tables: Column, heading: str) -> Column:
    """The first sibling table following an ``<h2>`` whose text is exactly ``heading``; NULL if none."""
    return F.get(F.filter(tables, lambda t: F.array_contains(t["anchors"], F.lit(heading))), 0)


def table_at(tables: Column, position: int) -> Column:
    """The first table that is the ``position``-th (from 1) among its siblings; NULL if there is none."""
    return F.get(F.filter(tables, lambda t: t["sibling_idx"] == position), 0)


def _cells_of(row_content: Column) -> Column:
    return F.arrays_zip(
        extract_all(row_content, _CELL, 1).alias("tag"),
        extract_all(row_content, _CELL, 2).alias("attrs"),
        extract_all(row_content, _CELL, 3).alias("content"),
    )


def table_rows(table: Column) -> Column:
    """``array<struct<row_idx, is_header, cells>>`` of a table; ``cells`` are fragments.

    A header row is one whose cells are all ``th``.
    """

    def row(content: Column, index: Column) -> Column:
        def described(cells: Column) -> Column:
            is_header = (F.size(cells) > 0) & F.forall(cells, lambda c: F.lower(c["tag"]) == F.lit("th"))
            return F.struct(
                (index + 1).alias("row_idx"), is_header.alias("is_header"), cells.alias("cells")
            )

        return _once(_cells_of(content), described)

    return F.transform(extract_all(table["content"], _ROW, 2), row)


def body_rows(table: Column) -> Column:
    """The table's rows that are not header rows."""
    return F.filter(table_rows(table), lambda r: ~r["is_header"])


def cell(row: Column, position: int) -> Column:
    """The ``position``-th cell (from 1) of a row; NULL when the row is shorter."""
    return F.get(row["cells"], position - 1)


def cell_tag(c: Column) -> Column:
    return F.lower(c["tag"])


def cell_nodes(c: Column) -> Column:
    """A cell's text nodes, decoded and untrimmed."""
    return text_nodes(c["content"])


def cell_text(c: Column) -> Column:
    """A cell's text: its text nodes joined, decoded and trimmed."""
    return node_text(text_nodes(c["content"]))


def cell_links(c: Column) -> Column:
    """``array<struct<href, text>>`` of the links in a cell, in order."""
    content = c["content"]
    pairs = F.arrays_zip(
        extract_all(content, _LINK, 1).alias("attrs"), extract_all(content, _LINK, 2).alias("inner")
    )
    return F.transform(
        pairs,
        lambda a: F.struct(
            attribute(a["attrs"], "href").alias("href"),
            node_text(text_nodes(a["inner"])).alias("text"),
        ),
    )


def first_link(c: Column) -> Column:
    """``struct<href, text>`` of a cell's first link; NULL fields without one."""
    content = c["content"]
    has_link = content.rlike(r"(?i)<a\b")
    return F.struct(
        F.when(has_link, attribute(F.regexp_extract(content, _LINK, 1), "href")).alias("href"),
        F.when(has_link, node_text(text_nodes(F.regexp_extract(content, _LINK, 2)))).alias("text"),
    )


def cell_img_src(c: Column) -> Column:
    """Source of the first image in a cell; NULL without an image or a source."""
    return attribute(first_tag(c["content"], "img"), "src")


def cell_span(c: Column) -> Column:
    """``struct<present, css_class>`` of the first span in a cell."""
    span = first_tag(c["content"], "span")
    return F.struct(span.isNotNull().alias("present"), attribute(span, "class").alias("css_class"))


def _span(c: Column, name: str) -> Column:
    """A cell's ``colspan`` or ``rowspan``: 1 when absent, invalid or below 1."""
    return F.greatest(F.coalesce(attribute(c["attrs"], name).try_cast("bigint"), F.lit(1)), F.lit(1))


def _columns_in_order(cells: Column) -> Column:
    """First grid column of each cell of a row that no cell from above reaches into."""
    start = F.struct(F.lit(0).cast("bigint").alias("next"), F.array().cast("array<bigint>").alias("columns"))
    return F.aggregate(
        cells,
        start,
        lambda acc, c: F.struct(
            (acc["next"] + c["colspan"]).alias("next"), F.concat(acc["columns"], F.array(acc["next"])).alias("columns")
        ),
    )["columns"]


def _grid_columns(rows: Column) -> Column:
    """First grid column of each cell, row by row, for tables with row spans.

    A cell takes the first column, from where the previous cell ended, that no
    cell of an earlier row still spans.  Spans are kept as ranges, so their
    length costs nothing.
    """
    ranges = F.array().cast("array<struct<first:bigint,end:bigint,left:bigint>>")

    def lay_out(acc: Column, row: Column) -> Column:
        above = acc["above"]

        def place(state: Column, c: Column) -> Column:
            after = F.filter(F.transform(above, lambda r: r["end"]), lambda end: end > state["next"])
            free = F.filter(
                F.concat(F.array(state["next"]), after),
                lambda k: ~F.exists(above, lambda r: (r["first"] <= k) & (k < r["end"])),
            )
            first = F.array_min(free)
            end = first + _span(c, "colspan")
            taken = F.struct(first.alias("first"), end.alias("end"), (_span(c, "rowspan") - 1).alias("left"))
            return F.struct(end.alias("next"), F.concat(state["taken"], F.array(taken)).alias("taken"))

        empty = F.struct(F.lit(0).cast("bigint").alias("next"), ranges.alias("taken"))
        taken = F.aggregate(row["cells"], empty, place)["taken"]
        lower = F.transform(above, lambda r: F.struct(r["first"].alias("first"), r["end"].alias("end"), (r["left"] - 1).alias("left")))
        return F.struct(
            F.filter(F.concat(lower, taken), lambda r: r["left"] > 0).alias("above"),
            F.concat(acc["out"], F.array(F.transform(taken, lambda r: r["first"]))).alias("out"),
        )

    start = F.struct(ranges.alias("above"), F.array().cast("array<array<bigint>>").alias("out"))
    return F.aggregate(rows, start, lay_out)["out"]


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per table row of every page, with every cell fully read.

    Columns: page_id, url, table_idx (document order, from 1), anchors (the
    ``<h2>`` texts this table is the first following table of), row_idx
    (from 1), is_header (all cells are ``th``) and cells: tag, text, text nodes,
    links, image source, span class, the cell's first column on the table's
    grid (from 0) and how many columns and rows it spans.  Only tables with a
    row span are laid out row after row.
    """
    tables = page_tables(pages).select("page_id", "url", F.explode("tables").alias("t"))
    t = F.col("t")
    # Only a table whose markup mentions a row span is laid out row after row;
    # every other table's rows are exploded as they are parsed.
    laid_out = F.when(
        t["content"].ilike("%rowspan%"),
        F.arrays_zip(table_rows(t).alias("r"), _grid_columns(table_rows(t)).alias("v")),
    ).otherwise(
        F.transform(table_rows(t), lambda r: F.struct(r.alias("r"), F.lit(None).cast("array<bigint>").alias("v")))
    )
    rows = tables.select(
        "page_id",
        "url",
        F.col("t.table_idx").alias("table_idx"),
        F.col("t.anchors").alias("anchors"),
        F.explode(laid_out).alias("z"),
    )

    def full_cell(c: Column) -> Column:
        span = cell_span(c)
        return F.struct(
            cell_tag(c).alias("tag"),
            cell_text(c).alias("text"),
            cell_nodes(c).alias("text_nodes"),
            cell_links(c).alias("links"),
            cell_img_src(c).alias("img_src"),
            span["css_class"].alias("span_class"),
            _span(c, "colspan").alias("colspan"),
            _span(c, "rowspan").alias("rowspan"),
        )

    detailed = rows.select(
        "page_id",
        "url",
        "table_idx",
        "anchors",
        F.col("z.r.row_idx").alias("row_idx"),
        F.col("z.r.is_header").alias("is_header"),
        F.transform("z.r.cells", full_cell).alias("cells"),
        F.col("z.v").alias("_grid"),
    )

    columns = F.coalesce("_grid", _columns_in_order(F.col("cells")))
    placed = F.zip_with("cells", columns, lambda c, k: c.withField("column", k))
    return detailed.withColumn("cells", placed).drop("_grid")


# Where cells reach on a table's grid: first column, end, rows left to cover, and their text.
_RANGES = "array<struct<first:int,end:int,left:int,text:string>>"
_SECTION_OR_ROW = r"(?i)<(/?t(?:head|body|foot)|tr)\b"
# No table has as many rows; the rest of a section counts as this many.
_TO_THE_END = 2**30


def _declared_span(c: Column, name: str, most: int) -> Column:
    """A cell's span as HTML reads it: leading digits, up to ``most``; 1 without any."""
    digits = F.regexp_extract(attribute(c["attrs"], name), r"^[ \t\n\f\r]*\+?([0-9]+)", 1)
    declared = F.least(F.coalesce(F.right(digits, F.lit(18)).try_cast("bigint"), F.lit(1)), F.lit(most)).cast("int")
    return F.when(F.lower(c["attrs"]).contains(name), declared).otherwise(F.lit(1))


def _covered(rows: Column) -> Column:
    """For each row ``struct<section, cells>``, the ranges of grid columns that cells cover there.

    A cell starts at the first column, from where the cell before it ended, that no
    cell from above covers.  It ends with its section at the latest.
    """
    ranges = F.array().cast(_RANGES)

    def lay_out(acc: Column, row: Column) -> Column:
        above = F.when(acc["section"] == row["section"], acc["above"]).otherwise(ranges)

        def place(state: Column, c: Column) -> Column:
            ends = F.filter(F.transform(above, lambda r: r["end"]), lambda end: end > state["next"])
            free = F.filter(
                F.concat(F.array(state["next"]), ends), lambda k: ~F.exists(above, lambda r: (r["first"] <= k) & (k < r["end"]))
            )

            def placed(first: Column) -> Column:
                end = (first + c["colspan"]).cast("int")
                own = F.struct(first.alias("first"), end.alias("end"), c["rowspan"].alias("left"), c["text"].alias("text"))
                return F.struct(end.alias("next"), F.concat(state["own"], F.array(own)).alias("own"))

            return _once(F.array_min(free), placed)

        def with_row(here: Column) -> Column:
            lower = F.transform(F.filter(here, lambda r: r["left"] > 1), lambda r: r.withField("left", r["left"] - 1))
            return F.struct(
                row["section"].alias("section"), lower.alias("above"), F.concat(acc["out"], F.array(here)).alias("out")
            )

        own = F.aggregate(row["cells"], F.struct(F.lit(0).alias("next"), ranges.alias("own")), place)["own"]
        return _once(F.concat(above, own), with_row)

    start = F.struct(F.lit(-1).alias("section"), ranges.alias("above"), F.array().cast(f"array<{_RANGES}>").alias("out"))
    return F.aggregate(rows, start, lay_out)["out"]


def html_table_records(pages: DataFrame) -> DataFrame:
    """Every table row of every page as a record: column names beside values.

    Columns: url, table_idx (the table's place on the page), sibling_idx (its place
    among the tables of its parent element), row_idx (among the table's records),
    names and values.  Names are the texts of the first row if all its cells are
    ``th``, else X1, X2, ...; both arrays have an entry for every column of the
    table's grid, NULL where no cell lies.  A cell's text stands wherever the cell
    spans.  A table inside another has records of its own; its text also belongs
    to the cell it lies in.
    """
    tables = page_tables(pages).select("url", F.explode("tables").alias("t"))
    marks = extract_all(F.col("t.content"), _SECTION_OR_ROW, 1)

    def row(r: Column, section: Column) -> Column:
        def placed(c: Column) -> Column:
            colspan, rowspan = _declared_span(c, "colspan", 1000), _declared_span(c, "rowspan", 65534)
            return F.struct(
                cell_text(c).alias("text"),
                F.greatest(colspan, F.lit(1)).alias("colspan"),
                F.when(rowspan == 0, F.lit(_TO_THE_END)).otherwise(rowspan).alias("rowspan"),
            )

        return F.struct(section.alias("section"), r["is_header"].alias("is_header"), F.transform(r["cells"], placed).alias("cells"))

    # A row's section is told by how many section tags come before it.
    before = F.transform(marks, lambda m, i: F.when(F.lower(m) == "tr", i))
    sections = F.transform(F.filter(before, lambda i: i.isNotNull()), lambda i, n: i - n)
    read = tables.select("url", "t.table_idx", "t.sibling_idx", F.zip_with(table_rows(F.col("t")), sections, row).alias("rows"))
    grid = read.select("*", _covered(F.col("rows")).alias("grid"))
    ends = F.transform(F.flatten("grid"), lambda r: r["end"])
    sized = grid.select("*", F.coalesce(F.array_max(ends), F.lit(0)).alias("width"), F.coalesce(F.get("rows", 0)["is_header"], F.lit(False)).alias("named"))

    def on_grid(ranges: Column) -> Column:
        columns = F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(columns, lambda k: F.get(F.filter(ranges, lambda r: (r["first"] <= k) & (k < r["end"])), 0)["text"])

    numbered = F.transform(on_grid(F.array().cast(_RANGES)), lambda _, k: F.concat(F.lit("X"), (k + 1).cast("string")))
    names = F.when(F.col("named"), on_grid(F.get("grid", 0))).otherwise(numbered)
    body = F.when(F.col("named"), F.slice("grid", 2, F.greatest(F.size("grid") - 1, F.lit(0)))).otherwise(F.col("grid"))
    records = sized.select("url", "table_idx", "sibling_idx", "width", names.alias("names"), F.posexplode(body).alias("at", "ranges"))
    return records.select("url", "table_idx", "sibling_idx", (F.col("at") + 1).alias("row_idx"), "names", on_grid(F.col("ranges")).alias("values"))
