"""Scalar expressions on literal values, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from podium.functions import columns as c


@pytest.fixture(scope="module")
def one(spark):
    def evaluate(expr, value, dtype="string"):
        df = spark.createDataFrame([(value,)], f"v {dtype}")
        return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]

    return evaluate


@pytest.mark.parametrize(
    "note, lead, spaced",
    [
        ("950 from 12 countries", 950, 12),
        ("11,319 from 206 countries", 11, 206),
        ("58 in 12 disciplines", 58, 12),
        ("in 12 disciplines", None, 12),
        ("58 disciplines", 58, None),
        ("99999999999 in 3 disciplines", None, 3),
        (None, None, None),
    ],
)
def test_note_counts(one, note, lead, spaced):
    assert one(c.leading_int, note) == lead
    assert one(c.spaced_int, note) == spaced


@pytest.mark.parametrize(
    "event, gender",
    [
        ("Relay, Long, Women", "Women"),
        ("Open", "Open"),
        ("Open,", ""),
        ("Sprint,\tMen \r\n", "Men"),
        (None, None),
    ],
)
def test_event_gender(one, event, gender):
    assert one(c.event_gender, event) == gender


def test_anchored_capture_keeps_value_on_a_miss(one):
    pattern = r"^/sport_groups/([A-Z0-9]+)$"
    assert one(lambda v: c.anchored_capture(v, pattern), "/sport_groups/S01") == "S01"
    assert one(lambda v: c.anchored_capture(v, pattern), "/other/AB") == "/other/AB"
    assert one(lambda v: c.anchored_capture(v, pattern), None) is None


def test_last_path_segment(one):
    assert one(c.last_path_segment, "/results/123") == "123"
    assert one(c.last_path_segment, "/results/") is None
    assert one(c.last_path_segment, "plain") == "plain"


def test_icon_flag(one):
    present = F.lit(True)
    assert one(lambda v: c.icon_flag(v, present), "glyphicon glyphicon-ok") is True
    assert one(lambda v: c.icon_flag(v, present), "glyphicon glyphicon-remove") is False
    assert one(lambda v: c.icon_flag(v, present), None) is False
    assert one(lambda v: c.icon_flag(v, F.lit(False)), "glyphicon-ok") is None


def test_country_group(one):
    for code, group in [("URS", "RUS"), ("EUN", "RUS"), ("ROC", "RUS"), ("GDR", "GER"), ("TCH", "CZE"),
                        ("ANZ", "AUS"), ("USA", "USA"), ("urs", "urs"), (None, None)]:
        assert one(c.country_group, code) == group


def test_safe_ratio(one):
    assert one(lambda v: c.safe_ratio(v, F.lit(0)), 5, "bigint") is None
    assert one(lambda v: c.safe_ratio(v, F.lit(4)), 1, "bigint") == 0.25
