"""Declared schemas of the crawl, the raw layer and the curated tables.

Tables are always read with these schemas, so a file that lacks a column
yields NULLs instead of a silently different shape, and no job depends on
schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SITE_PAGES = _schema(
    ("page_id", _L),
    ("url", _S),
    ("fetched_at", T.TimestampType()),
    ("status", _I),
    ("html", _S),
)

DISCIPLINES = _schema(
    ("discipline_id", _S),
    ("discipline", _S),
    ("sport", _S),
    ("season", _S),
    ("on_program", _B),
    ("sport_id", _S),
)

COUNTRIES = _schema(
    ("country_id", _S),
    ("country_name", _S),
    ("competed_modern", _B),
)

EXTRACTED_COUNTRIES = _schema(
    ("country_id", _S),
    ("country_name", _S),
    ("competed_modern", _B),
    ("country_group_id", _S),
)

EDITIONS = _schema(
    ("edition_id", _L),
    ("year", _I),
    ("season", _S),
    ("host_country", _S),
    ("city", _S),
    ("competition", _S),
    ("note", _S),
    ("participant_note", _S),
    ("medal_events_note", _S),
)

ENRICHED_EDITIONS = _schema(
    ("edition_id", _L),
    ("year", _I),
    ("season", _S),
    ("city", _S),
    ("host_country", _S),
    ("competition", _S),
    ("note", _S),
    ("participant_note", _S),
    ("medal_events_note", _S),
    ("participant_count", _I),
    ("country_count", _I),
    ("medal_event_count", _I),
    ("discipline_count", _I),
)

EDITION_DISCIPLINES = _schema(("edition_id", _L), ("discipline_id", _S))

EDITION_EVENTS = _schema(
    ("edition_id", _L),
    ("discipline_id", _S),
    ("result_id", _L),
    ("event", _S),
    ("event_date", _S),
)

EDITION_EVENT_MEDALS = _schema(
    ("edition_id", _L),
    ("discipline_id", _S),
    ("result_id", _L),
    ("event", _S),
    ("medal", _S),
    ("participant", _S),
    ("country", _S),
)

EDITION_MEDAL_SUMMARY = _schema(
    ("edition_id", _L),
    ("country", _S),
    ("gold", _I),
    ("silver", _I),
    ("bronze", _I),
    ("total", _I),
)

EDITION_DISCIPLINE_MEDAL_SUMMARY = _schema(
    ("edition_id", _L),
    ("discipline_id", _S),
    ("country_name", _S),
    ("country", _S),
    ("gold", _I),
    ("silver", _I),
    ("bronze", _I),
    ("total", _I),
)

MEDALS = _schema(
    ("year", _I),
    ("season", _S),
    ("discipline_id", _S),
    ("discipline", _S),
    ("event", _S),
    ("gender", _S),
    ("medal", _S),
    ("country", _S),
    ("participant", _S),
)

MEDAL_TABLE = _schema(
    ("year", _I),
    ("season", _S),
    ("discipline_id", _S),
    ("discipline", _S),
    ("gender", _S),
    ("country", _S),
    ("gold", _L),
    ("silver", _L),
    ("bronze", _L),
    ("total", _L),
    ("weighted", _L),
)

# Stored tables of the raw layer, by name, as the site's tables are stored.
RAW_TABLES: dict[str, T.StructType] = {
    "disciplines": DISCIPLINES,
    "countries": COUNTRIES,
    "editions": EDITIONS,
    "edition_disciplines": EDITION_DISCIPLINES,
    "edition_events": EDITION_EVENTS,
    "edition_event_medals": EDITION_EVENT_MEDALS,
    "edition_medal_summary": EDITION_MEDAL_SUMMARY,
    "edition_discipline_medal_summary": EDITION_DISCIPLINE_MEDAL_SUMMARY,
}

CURATED_TABLES: dict[str, T.StructType] = {
    "medals": MEDALS,
    "medal_table": MEDAL_TABLE,
}

ALL_TABLES: dict[str, T.StructType] = {"site_pages": SITE_PAGES, **RAW_TABLES, **CURATED_TABLES}
