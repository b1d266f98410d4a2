"""Acquisition: from the current crawled pages to the eight raw tables.

Every extractor takes ``page_tables`` of the current pages (one row per page
with its tables, see :mod:`podium.operators.html_tables`) and returns one raw
table.  The page kind is told by its URL; the table by its position or by
the ``<h2>`` heading before it.  Rows come from the page's own cells, so an
attribute missing in one row (no flag, no status icon) is NULL in that row
only.  Cell text is the cell's decoded text nodes joined and trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import (
    EM_DASH,
    MEDALS,
    anchored_capture,
    country_group,
    event_gender,
    flatten_newlines,
    icon_flag,
    last_path_segment,
    leading_int,
    spaced_int,
    strip_outer,
)
from podium.operators.html_tables import (
    body_rows,
    cell,
    cell_img_src,
    cell_links,
    cell_nodes,
    cell_span,
    cell_tag,
    cell_text,
    first_link,
    table_after,
    table_at,
    table_rows,
)
from podium.sources.crawl import discipline_page_ids, edition_page_id, edition_url


def _text(row: Column, n: int) -> Column:
    return cell_text(cell(row, n))


def _first_href(row: Column, n: int) -> Column:
    return first_link(cell(row, n))["href"]


def _icon(row: Column, n: int) -> Column:
    span = cell_span(cell(row, n))
    return icon_flag(span["css_class"], span["present"])


def _int_text(row: Column, n: int) -> Column:
    return _text(row, n).try_cast("int")


def _rows_of(tables: DataFrame, table: Column, *carry: Column) -> DataFrame:
    """Explode the body rows of the chosen table, carrying page-level columns."""
    return tables.select(*carry, F.explode(body_rows(table)).alias("r")).filter(
        F.col("r").isNotNull()
    )


def _page(tables: DataFrame, url: str) -> DataFrame:
    return tables.filter(F.col("url") == F.lit(url))


def extract_disciplines(tables: DataFrame) -> DataFrame:
    """The discipline list of ``/sports``: first table, five cells per row."""
    rows = _rows_of(_page(tables, "/sports"), table_at(F.col("tables"), 1))
    r = F.col("r")
    return rows.select(
        _text(r, 1).alias("discipline_id"),
        _text(r, 2).alias("discipline"),
        _text(r, 3).alias("sport"),
        _text(r, 4).alias("season"),
        _icon(r, 5).alias("on_program"),
        anchored_capture(_first_href(r, 3), r"^/sport_groups/([A-Z0-9]+)$").alias("sport_id"),
    )


def extract_countries(tables: DataFrame) -> DataFrame:
    """Country codes of ``/countries`` with the successor group of historic codes."""
    rows = _rows_of(_page(tables, "/countries"), table_at(F.col("tables"), 1))
    r = F.col("r")
    country_id = _text(r, 1)
    return rows.select(
        country_id.alias("country_id"),
        _text(r, 2).alias("country_name"),
        _icon(r, 3).alias("competed_modern"),
        country_group(country_id).alias("country_group_id"),
    )


def _is_index(url: Column) -> Column:
    return url.startswith("/editions?page=")


def _index_rows(tables: Column) -> Column:
    """``array<struct<season, r>>``: the rows of an index page's Summer table, then of its Winter table."""

    def tagged(season: str, position: int) -> Column:
        rows = F.coalesce(body_rows(table_at(tables, position)), F.array())
        return F.transform(rows, lambda r: F.struct(F.lit(season).alias("season"), r.alias("r")))

    return F.concat(tagged("Summer", 1), tagged("Winter", 2))


def _edition_id(r: Column) -> Column:
    href = _first_href(r, 1)
    return F.when(href.rlike(r"^/editions/[0-9]+$"), F.regexp_extract(href, r"([0-9]+)$", 1).try_cast("bigint"))


def _was_held(r: Column) -> Column:
    return F.coalesce(_text(r, 5) != F.lit(EM_DASH), F.lit(False))


def _edition_columns(r: Column) -> list[Column]:
    flag = cell_img_src(cell(r, 4))
    return [
        _edition_id(r).alias("edition_id"),
        _int_text(r, 2).alias("year"),
        F.col("season"),
        _text(r, 3).alias("city"),
        anchored_capture(flag, r"^/images/flags/([A-Z]+)\.png$").alias("host_country"),
        _text(r, 5).alias("competition"),
        _text(r, 6).alias("note"),
    ]


def extract_editions(tables: DataFrame) -> DataFrame:
    """Editions of the index pages ``/editions?page=N``: Summer table, then Winter table.

    Editions whose competition is an em dash were not held and are dropped.
    """
    rows = tables.filter(_is_index(F.col("url"))).select(F.inline(_index_rows(F.col("tables"))))
    return rows.filter(_was_held(F.col("r"))).select(*_edition_columns(F.col("r")))


def linked_pages(tables: DataFrame) -> DataFrame:
    """(edition_id, discipline_id) of every page that index and edition pages link to, with repeats.

    An edition page has a NULL discipline.  Each page is read once, whichever kind it is.
    """
    url = F.col("url")

    def link(edition_id: Column, discipline_id: Column) -> Column:
        return F.struct(edition_id.alias("edition_id"), discipline_id.alias("discipline_id"))

    held = F.filter(_index_rows(F.col("tables")), lambda x: _was_held(x["r"]))
    editions = F.transform(held, lambda x: link(_edition_id(x["r"]), F.lit(None).cast("string")))
    cells = F.flatten(F.transform(table_rows(table_after(F.col("tables"), "Medal Disciplines")), lambda r: r["cells"]))
    links = F.flatten(F.transform(F.filter(cells, lambda c: cell_tag(c) == "td"), cell_links))
    # A link that ends in a slash names no discipline; it must not pass for the edition's page.
    named = F.filter(links, lambda x: last_path_segment(x["href"]).isNotNull())
    disciplines = F.transform(named, lambda x: link(edition_page_id(url), last_path_segment(x["href"])))
    pages = tables.filter(_is_index(url) | edition_page_id(url).isNotNull())
    return pages.select(F.inline(F.when(_is_index(url), editions).otherwise(disciplines)))


def _fact(facts: Column, label: str) -> Column:
    """The value that a Facts table gives for ``label``, on one line."""
    labelled = F.filter(body_rows(facts), lambda r: _text(r, 1) == F.lit(label))
    nodes = cell_nodes(cell(F.get(labelled, 0), 2))
    return strip_outer(flatten_newlines(F.array_join(nodes, "")))


def enriched_editions(tables: DataFrame) -> DataFrame:
    """Editions with the two notes of their edition page and the four counts they declare.

    The page is ``/editions/<edition_id>``; an edition without a current page
    keeps NULL notes and counts.  Index and edition pages are read in one pass;
    listed editions then meet their page's notes by URL.
    """
    url, facts = F.col("url"), table_after(F.col("tables"), "Facts")
    on_page = edition_page_id(url).isNotNull()
    # An edition page passes one row on, so that its notes reach the editions listed elsewhere.
    pages = tables.filter(_is_index(url) | on_page).select(
        F.when(on_page, url).alias("page_url"),
        F.when(on_page, F.struct(_fact(facts, "Participants").alias("participant_note"), _fact(facts, "Medal events").alias("medal_events_note"))).alias("notes"),
        F.when(on_page, F.array(F.struct(F.lit(None).cast("string").alias("season"), F.get(body_rows(facts), 0).alias("r")))).otherwise(_index_rows(F.col("tables"))).alias("rows"),
    )
    rows = pages.select("page_url", "notes", F.inline("rows")).filter(F.col("page_url").isNotNull() | _was_held(F.col("r")))
    listed = rows.select("page_url", "notes", *_edition_columns(F.col("r")))
    # Editions without an id have no page; their own values deal them out.
    own = F.concat(F.lit("?"), F.xxhash64("year", "city", "competition", "note").cast("string"))
    keyed = listed.withColumn("url", F.coalesce("page_url", edition_url(F.col("edition_id")), own))
    noted = keyed.withColumn("notes", F.max("notes").over(Window.partitionBy("url"))).filter(F.col("page_url").isNull())
    return noted.select(
        "edition_id",
        "year",
        "season",
        "city",
        "host_country",
        "competition",
        "note",
        "notes.participant_note",
        "notes.medal_events_note",
        leading_int("notes.participant_note").alias("participant_count"),
        spaced_int("notes.participant_note").alias("country_count"),
        leading_int("notes.medal_events_note").alias("medal_event_count"),
        spaced_int("notes.medal_events_note").alias("discipline_count"),
    )


def extract_edition_disciplines(tables: DataFrame) -> DataFrame:
    """One row per link in a td cell of each edition page's Medal Disciplines table."""
    pages = tables.select(
        edition_page_id(F.col("url")).alias("edition_id"),
        table_after(F.col("tables"), "Medal Disciplines").alias("t"),
    ).filter(F.col("edition_id").isNotNull() & F.col("t").isNotNull())
    cells = pages.select("edition_id", F.explode(table_rows(F.col("t"))).alias("r")).select(
        "edition_id", F.explode("r.cells").alias("c")
    )
    links = cells.filter(cell_tag(F.col("c")) == F.lit("td")).select(
        "edition_id", F.explode(cell_links(F.col("c"))).alias("a")
    )
    return links.select("edition_id", last_path_segment(F.col("a.href")).alias("discipline_id"))


def _medal_counts(r: Column, first: int) -> list[Column]:
    return [_int_text(r, first + i).alias(c) for i, c in enumerate(["gold", "silver", "bronze", "total"])]


def extract_medal_summary(tables: DataFrame) -> DataFrame:
    """Each edition page's Medal table: code (cell 2) and the four counts."""
    pages = tables.select(
        edition_page_id(F.col("url")).alias("edition_id"),
        table_after(F.col("tables"), "Medal table").alias("t"),
    ).filter(F.col("edition_id").isNotNull())
    rows = _rows_of(pages, F.col("t"), F.col("edition_id"))
    r = F.col("r")
    return rows.select("edition_id", _text(r, 2).alias("country"), *_medal_counts(r, 3))


def _discipline_pages(tables: DataFrame, heading: str) -> DataFrame:
    edition_id, discipline_id = discipline_page_ids(F.col("url"))
    return tables.select(
        "page_id",
        edition_id.alias("edition_id"),
        discipline_id.alias("discipline_id"),
        table_after(F.col("tables"), heading).alias("t"),
    ).filter(F.col("edition_id").isNotNull())


def _result_id(href: Column) -> Column:
    return last_path_segment(href).try_cast("bigint")


def extract_events(tables: DataFrame) -> DataFrame:
    """Each edition-discipline page's Events table, without its last body row (the footer)."""
    pages = _discipline_pages(tables, "Events").withColumn("body", body_rows(F.col("t")))
    without_footer = F.slice(F.col("body"), 1, F.greatest(F.size("body") - 1, F.lit(0)))
    rows = pages.select("edition_id", "discipline_id", F.explode(without_footer).alias("r"))
    r = F.col("r")
    event = _text(r, 1)
    return rows.select(
        "edition_id",
        "discipline_id",
        _result_id(_first_href(r, 1)).alias("result_id"),
        event.alias("event"),
        _text(r, 2).alias("event_date"),
        event_gender(event).alias("gender"),
    )


def extract_discipline_summary(tables: DataFrame) -> DataFrame:
    """Each edition-discipline page's Medal table: name, code and the four counts."""
    pages = _discipline_pages(tables, "Medal table")
    rows = _rows_of(pages, F.col("t"), F.col("edition_id"), F.col("discipline_id"))
    r = F.col("r")
    return rows.select(
        "edition_id",
        "discipline_id",
        _text(r, 1).alias("country_name"),
        _text(r, 2).alias("country"),
        *_medal_counts(r, 3),
    )


def _winners(r: Column) -> Column:
    """The three medal cells of a grid row as (medal, names, codes) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(medal).alias("medal"),
                cell_nodes(cell(r, 2 + 2 * k)).alias("names"),
                F.coalesce(cell_nodes(cell(r, 3 + 2 * k)), F.array()).alias("codes"),
            )
            for k, medal in enumerate(MEDALS)
        ]
    )


def extract_event_medals(tables: DataFrame, with_page_id: bool = False) -> DataFrame:
    """Each winners grid (table after Medals) as one row per medal and participant.

    Name i of a cell is paired with code ``i mod n`` of the cell beside it, as
    the site lays out teams whose members share fewer codes; no code gives
    NULL.  An em dash name is a medal not awarded: NULL participant and
    country.  An empty name cell gives no row.  ``with_page_id`` keeps the id
    of the fetch each row came from as a first column.
    """
    pages = _discipline_pages(tables, "Medals")
    rows = _rows_of(pages, F.col("t"), F.col("page_id"), F.col("edition_id"), F.col("discipline_id"))
    r = F.col("r")
    link = first_link(cell(r, 1))
    grid = rows.select(
        "page_id",
        "edition_id",
        "discipline_id",
        _result_id(link["href"]).alias("result_id"),
        link["text"].alias("event"),
        F.inline(_winners(r)),
    )
    named = grid.select(
        "page_id", "edition_id", "discipline_id", "result_id", "event", "medal", "codes",
        F.posexplode("names").alias("i", "name"),
    )
    n_codes = F.size("codes")
    code = F.when(n_codes > 0, F.get(F.col("codes"), F.col("i") % n_codes))
    awarded = F.col("name") != F.lit(EM_DASH)
    return named.select(
        *(["page_id"] if with_page_id else []),
        "edition_id",
        "discipline_id",
        "result_id",
        "event",
        "medal",
        F.when(awarded, F.col("name")).alias("participant"),
        F.when(awarded, code).alias("country"),
        event_gender("event").alias("gender"),
    )
