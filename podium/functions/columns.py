"""Scalar Column expressions.

All are built from Spark's own functions, so they run inside whole-stage
code generation and never leave the JVM.  Parsing follows the site's text
literally: a note ``"11,319 from 206 countries"`` declares 11 participants,
and a missing pattern gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"

# Characters trimmed from both ends of cell texts and genders: space, tab, CR, LF.
OUTER_SPACE = " \t\r\n"

# Medal names as the site writes them, in podium order.
MEDALS = ("Gold", "Silver", "Bronze")

# Weights of the scored medal table: gold, silver, bronze.
DEFAULT_WEIGHTS = (7, 4, 2)

# Historic country codes and the successor group each is merged into.
COUNTRY_LINEAGE = {
    "URS": "RUS",
    "EUN": "RUS",
    "ROC": "RUS",
    "SAA": "GER",
    "GDR": "GER",
    "FRG": "GER",
    "BOH": "CZE",
    "TCH": "CZE",
    "ANZ": "AUS",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF at both ends (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(OUTER_SPACE))


def event_gender(event: Column | str) -> Column:
    """Text after the event name's last comma, trimmed.

    The whole name when it has no comma; ``''`` after a trailing comma.
    """
    return strip_outer(F.substring_index(_col(event), ",", -1))


def leading_int(text: Column | str) -> Column:
    """Leading run of ASCII digits as int; NULL when absent or out of range."""
    return F.regexp_substr(_col(text), F.lit("^[0-9]+")).try_cast("int")


def spaced_int(text: Column | str) -> Column:
    """First run of digits with a space on each side, as int; NULL when absent."""
    found = F.regexp_substr(_col(text), F.lit(" [0-9]+ "))
    return F.trim(found).try_cast("int")


def flatten_newlines(text: Column | str) -> Column:
    """Replace every LF with a space."""
    return F.translate(_col(text), "\n", " ")


def anchored_capture(text: Column | str, pattern: str) -> Column:
    """Group 1 of ``pattern`` when the whole value matches, else the value unchanged."""
    return F.regexp_replace(_col(text), F.lit(pattern), F.lit("$1"))


def last_path_segment(text: Column | str) -> Column:
    """Text after the last ``/``; NULL when the value ends with ``/``."""
    return F.regexp_substr(_col(text), F.lit("[^/]+$"))


def icon_flag(css_class: Column | str, present: Column) -> Column:
    """True when the text after the class's last hyphen is ``ok``.

    False for any other class, NULL where ``present`` is false (no icon).
    """
    tail = F.regexp_substr(F.coalesce(_col(css_class), F.lit("")), F.lit("[^-]+$"))
    return F.when(present, F.coalesce(tail == F.lit("ok"), F.lit(False)))


def safe_ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))


def medal_count(medal: Column | str, value: str) -> Column:
    """Rows whose medal is exactly ``value``."""
    return F.count_if(_col(medal) == F.lit(value))


def weighted_score(
    gold: Column | str,
    silver: Column | str,
    bronze: Column | str,
    weights: tuple[int, int, int] = DEFAULT_WEIGHTS,
) -> Column:
    wg, ws, wb = weights
    return _col(gold) * F.lit(wg) + _col(silver) * F.lit(ws) + _col(bronze) * F.lit(wb)


def country_group(country: Column | str, lineage: dict[str, str] | None = None) -> Column:
    """Successor group of a country code; codes outside the lineage map to themselves."""
    lineage = COUNTRY_LINEAGE if lineage is None else lineage
    pairs = [F.lit(x) for kv in lineage.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(country)), _col(country))


def plain_int_text(value: Column | str) -> Column:
    """An integral id printed in plain decimal (no padding, sign or decimals)."""
    return _col(value).cast("bigint").cast("string")
