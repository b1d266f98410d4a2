"""Forecast medal shares against the years they leave out."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from podium.plans import entrypoints, forecast


def _shares(table):
    totals, shares = defaultdict(int), defaultdict(float)
    rows = [r for r in table.groupBy("season", "year", "country").agg(F.sum("total").alias("n")).collect() if r.year]
    for r in rows:
        totals[r.season, r.year] += r.n
    for r in rows:
        shares[r.season, r.year, r.country] = r.n / totals[r.season, r.year]
    return shares


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_no_worse_than_repeating_the_last_year(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    shares = _shares(entrypoints.medal_table(spark, root))
    found = entrypoints.medal_share_forecast(spark, root).collect()
    for season in {s for s, _, _ in shares}:
        *_, before, held_out = sorted({y for s, y, _ in shares if s == season})
        rows = {r.country: r for r in found if r.season == season}
        assert set(rows) == {c for s, y, c in shares if s == season and y < held_out}
        assert {r.year for r in rows.values()} == {held_out}
        assert all(0 <= r.predicted_share <= 1 and r.actual_share == pytest.approx(shares[season, held_out, c]) for c, r in rows.items())
        error = sum(abs(r.predicted_share - r.actual_share) for r in rows.values())
        assert error <= sum(abs(shares[season, before, c] - r.actual_share) for c, r in rows.items())


def test_the_latest_year_changes_no_forecast(spark):
    # Made-up totals: year 0 and a year without medals are ignored.
    past = [("Summer", 1990 + 2 * i, c, n) for i in range(6) for c, n in (("AAA", 3 + i % 2), ("BBB", 5), ("CCC", i == 2))]
    past += [("Summer", 0, "AAA", 50), ("Summer", 2001, "AAA", 0), ("Winter", 1994, "AAA", 1)]
    schema = "season string, year int, country string, total bigint"

    def forecasts(latest):
        table = spark.createDataFrame([(s, y, c, int(n)) for s, y, c, n in past + latest], schema)
        return {(r.season, r.country): (r.year, r.predicted_share) for r in forecast.medal_share_forecast(table).collect()}

    one = forecasts([("Summer", 2002, "AAA", 9)])
    assert one == forecasts([("Summer", 2002, "BBB", 1), ("Summer", 2002, "DDD", 7)])
    assert set(one) == {("Summer", c) for c in ("AAA", "BBB", "CCC")} and {y for y, _ in one.values()} == {2002}
    assert forecast.medal_share_forecast(spark.createDataFrame([], schema)).collect() == []
