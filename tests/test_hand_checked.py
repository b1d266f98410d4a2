"""A small case worked out by hand: ties, an unawarded medal, a two-name team,
a discipline held outside its usual season, and planted mismatches.

All names, codes, years and counts are made up for the test.
"""

from fractions import Fraction

import pytest

from podium.plans import curate, reconcile, reports
from podium.sources import schemas


@pytest.fixture(scope="module")
def case(spark):
    disciplines = spark.createDataFrame(
        [("SWM", "Swimming", "Aquatics", "Summer", True, "S1"), ("FSK", "Figure Skating", "Skating", "Winter", True, "S2")],
        schemas.DISCIPLINES,
    )
    editions = spark.createDataFrame(
        [
            (1, 2000, "Summer", "AUS", "City A", "Games", None, None, "4 in 2 disciplines"),
            (2, 2002, "Winter", "USA", "City B", "Games", None, None, "1 in 2 disciplines"),
            (3, 2004, "Summer", "GRE", "City C", "Games", None, None, "1 in 1 disciplines"),
        ],
        schemas.EDITIONS,
    )
    pairs = spark.createDataFrame([(1, "SWM"), (1, "FSK"), (2, "FSK")], schemas.EDITION_DISCIPLINES)
    events = spark.createDataFrame(
        [
            (1, "SWM", 101, "Sprint, Men", "1 Aug"),
            (1, "SWM", 102, "Relay, Long, Women", "2 Aug"),
            (1, "FSK", 103, "Pairs, Mixed", "3 Aug"),
            (2, "FSK", 201, "Singles, Women", "4 Feb"),
        ],
        schemas.EDITION_EVENTS,
    )
    rows = [
        (1, "SWM", 101, "Sprint, Men", "Gold", "P1", "USA"),
        (1, "SWM", 101, "Sprint, Men", "Silver", "P2", "AUS"),
        (1, "SWM", 101, "Sprint, Men", "Bronze", "P3", "GER"),
        (1, "SWM", 102, "Relay, Long, Women", "Gold", "P4", "AUS"),
        (1, "SWM", 102, "Relay, Long, Women", "Silver", "P5", "USA"),
        (1, "SWM", 102, "Relay, Long, Women", "Bronze", None, None),
        (1, "FSK", 103, "Pairs, Mixed", "Gold", "P6", "GER"),
        (1, "FSK", 103, "Pairs, Mixed", "Silver", "P7", "CAN"),
        (1, "FSK", 103, "Pairs, Mixed", "Silver", "P8", "CAN"),
        (2, "FSK", 201, "Singles, Women", "Gold", "P9", "CAN"),
        (2, "FSK", 201, "Singles, Women", "Silver", "P10", "USA"),
        (2, "FSK", 201, "Singles, Women", "Bronze", "P11", "USA"),
    ]
    awards = spark.createDataFrame(rows, schemas.EDITION_EVENT_MEDALS)
    summary = spark.createDataFrame(
        [
            (1, "USA", 1, 1, 0, 2),
            (1, "AUS", 1, 1, 0, 2),
            (1, "GER", 1, 0, 1, 2),
            (1, "CAN", 0, 1, 0, 1),
            (2, "CAN", 1, 0, 0, 1),
            (2, "USA", 0, 1, 1, 2),
            (3, "GRE", 1, 0, 0, 1),
        ],
        schemas.EDITION_MEDAL_SUMMARY,
    )
    medals = curate.medal_details(awards, editions, disciplines)
    return {
        "editions": editions,
        "pairs": pairs,
        "events": events,
        "awards": awards,
        "summary": summary,
        "medals": medals,
        "table": curate.medal_table(medals),
    }


def _set(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_count_checks(case):
    d = reconcile.check_discipline_counts(case["pairs"], case["editions"])
    assert _set(d, "edition_id", "counted", "declared") == [(2, 1, 2)]
    e = reconcile.check_event_counts(case["events"], case["editions"])
    assert _set(e, "edition_id", "counted", "declared") == [(1, 3, 4)]
    both = reconcile.check_counts_null_safe(case["pairs"], case["events"], case["editions"])
    assert _set(both, "check", "edition_id", "counted", "declared") == [
        ("disciplines", 2, 1, 2),
        ("disciplines", 3, None, 1),
        ("events", 1, 3, 4),
        ("events", 3, None, 1),
    ]


def test_medal_totals_check(case):
    got = reconcile.check_medal_totals(case["awards"], case["summary"])
    assert _set(
        got, "edition_id", "country", "gold_counted", "silver_counted", "bronze_counted", "total_counted",
        "gold", "silver", "bronze", "total",
    ) == sorted(
        [
            (1, None, 0, 0, 1, 1, 0, 0, 0, 0),
            (1, "CAN", 0, 2, 0, 2, 0, 1, 0, 1),
            (3, "GRE", 0, 0, 0, 0, 1, 0, 0, 1),
        ],
        key=repr,
    )


def test_curated_tables(case):
    assert case["medals"].count() == 11
    table = case["table"]
    assert table.count() == 9
    fsk_seasons = {r["season"] for r in table.filter("discipline_id = 'FSK'").collect()}
    assert fsk_seasons == {"Summer", "Winter"}


def test_standings_winner_and_shares(case):
    standings = reports.all_country_standings(case["table"])
    got = _set(standings, "year", "country", "gold", "total", "weighted", "gold_rank", "total_rank",
               "weighted_rank", "winner")
    assert got == sorted(
        [
            (2000, "AUS", 1, 2, 11, 1, 1, 1, "AUS"),
            (2000, "USA", 1, 2, 11, 1, 1, 1, "AUS"),
            (2000, "GER", 1, 2, 9, 1, 1, 3, "AUS"),
            (2000, "CAN", 0, 2, 8, 4, 1, 4, "AUS"),
            (2002, "CAN", 1, 1, 7, 1, 2, 1, "CAN"),
            (2002, "USA", 0, 2, 6, 2, 1, 2, "CAN"),
        ],
        key=repr,
    )
    usa = _set(reports.country_standings(case["table"], "USA"), "year", "winner")
    assert usa == [(2000, "AUS"), (2002, "CAN")]
    shares = {
        r["year"]: Fraction(r["weighted_share"]).limit_denominator(100)
        for r in reports.country_edition_share(case["table"], "USA").collect()
    }
    assert shares == {2000: Fraction(11, 39), 2002: Fraction(6, 13)}


def test_discipline_totals_and_shares(case):
    totals = _set(reports.country_discipline_totals(case["table"], "USA"), "season", "discipline_id", "gold", "total", "weighted")
    assert totals == [("Summer", "SWM", 1, 2, 11), ("Winter", "FSK", 0, 2, 6)]
    shares = reports.country_discipline_share(case["table"], "USA").collect()
    got = {
        (r["season"], r["discipline_id"]): tuple(
            Fraction(r[c]).limit_denominator(100) for c in ("gold_share", "total_share", "weighted_share")
        )
        for r in shares
    }
    assert got == {
        ("Winter", "FSK"): (Fraction(0), Fraction(2, 3), Fraction(6, 13)),
        ("Summer", "SWM"): (Fraction(1, 2), Fraction(2, 5), Fraction(11, 24)),
        ("Summer", "FSK"): (Fraction(0), Fraction(0), Fraction(0)),
    }
