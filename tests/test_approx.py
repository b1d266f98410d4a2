"""Distinct-count estimates against exact counts, within the allowed error."""

import os

import pytest
from pyspark.sql import functions as F

from podium.plans import awards
from podium.sources.tables import read_table


def _within(estimate, exact):
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_estimates_within_error(spark, data_dir, folder):
    medals = read_table(spark, os.path.join(data_dir, folder), "edition_event_medals")
    cases = [
        (awards.approx_distinct_participants(medals), medals.groupBy("edition_id"), "edition_id"),
        (
            awards.approx_country_participants(medals),
            medals.filter(F.col("country").isNotNull()).groupBy("country"),
            "country",
        ),
    ]
    for approx, grouped, key in cases:
        exact = grouped.agg(F.count_distinct("participant").alias("exact")).withColumnRenamed(key, "_k")
        both = approx.join(exact, approx[key].eqNullSafe(exact["_k"]), "full").collect()
        assert both and all(r["participants"] is not None and r["exact"] is not None for r in both)
        bad = [r for r in both if not _within(r["participants"], r["exact"])]
        assert not bad, bad[:5]
