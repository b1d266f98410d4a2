"""What lies behind a standing: whether it depends on the medal weights, and what moved a country's share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import DEFAULT_FOCUS_COUNTRY
from podium.plans.curate import MEDAL_TABLE_SQL


def weight_proof_standings(medal_table: DataFrame) -> DataFrame:
    """How many countries each country beats, and is beaten by, at a year and season under every medal weighting.

    A weighting is any gold > silver > bronze > 0.  One country beats another under
    all of them exactly when its golds, its golds and silvers, and its total are each
    at least as large and one is larger.  Countries are compared within one row per
    year and season, which holds a short entry for each country with a medal there.
    """
    sums = [F.sum(c).alias(c) for c in ("gold", "silver", "bronze")]
    countries = medal_table.groupBy("year", "season", "country").agg(*sums)
    editions = countries.groupBy("year", "season").agg(F.collect_list(F.struct("country", "gold", "silver", "bronze")).alias("all"))

    def beats(a, b):
        steps = [(x["gold"], x["gold"] + x["silver"], x["gold"] + x["silver"] + x["bronze"]) for x in (a, b)]
        least = [x >= y for x, y in zip(*steps)]
        more = [x > y for x, y in zip(*steps)]
        return least[0] & least[1] & least[2] & (more[0] | more[1] | more[2])

    def judged(own):
        won = F.size(F.filter("all", lambda other: beats(own, other))).cast("bigint")
        lost = F.size(F.filter("all", lambda other: beats(other, own))).cast("bigint")
        return F.struct(
            *[own[c].alias(c) for c in ("country", "gold", "silver", "bronze")],
            won.alias("beats"), lost.alias("beaten_by"), (won == F.size("all") - 1).alias("undisputed"),
        )

    return editions.select("year", "season", F.inline(F.transform("all", judged)))


def share_change_drivers(medal_table: DataFrame, country: str = DEFAULT_FOCUS_COUNTRY, split_year: int = 1960) -> DataFrame:
    """Why the focus country's share of a season's medals differs before and from ``split_year`` on.

    A discipline's ``results_effect`` is the change of the country's share in it at
    the mean weight of the discipline among all medals; ``programme_effect`` is the
    change of that weight at the mean share.  Over a season they add up to the whole
    change.  A discipline held in one period only has the same share in both.
    """
    early, own = F.col("year") < split_year, F.col("country") == country

    def medals(condition):
        return F.sum(F.when(condition, F.col("total")).otherwise(0))

    disciplines = medal_table.where("year != 0").groupBy("season", "discipline_id").agg(
        F.max("discipline").alias("discipline"),
        medals(early).alias("before"), medals(~early).alias("after"),
        medals(early & own).alias("own_before"), medals(~early & own).alias("own_after"),
    )
    season = Window.partitionBy("season")  # a row for each discipline
    weights = {f"weight_{p}": F.try_divide(F.col(p), F.sum(p).over(season)) for p in ("before", "after")}
    shares = {f"share_{p}": F.coalesce(F.try_divide(f"own_{p}", p), F.try_divide(f"own_{q}", q)) for p, q in (("before", "after"), ("after", "before"))}
    both = disciplines.withColumns(weights | shares).where("weight_before IS NOT NULL AND weight_after IS NOT NULL AND before + after > 0")
    return both.selectExpr(
        "season", "discipline_id", "discipline",
        "(share_after - share_before) * (weight_before + weight_after) / 2 AS results_effect",
        "(weight_after - weight_before) * (share_before + share_after) / 2 AS programme_effect",
    )


WEIGHT_PROOF_STANDINGS_SQL = f"""
WITH s AS (
  SELECT year, season, country, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver, sum(bronze)::BIGINT AS bronze
  FROM ({MEDAL_TABLE_SQL}) GROUP BY ALL
),
won AS (
  SELECT a.year, a.season, a.country AS winner, b.country AS loser
  FROM s a JOIN s b ON a.year = b.year AND a.season IS NOT DISTINCT FROM b.season
  WHERE a.gold >= b.gold AND a.gold + a.silver >= b.gold + b.silver
    AND a.gold + a.silver + a.bronze >= b.gold + b.silver + b.bronze
    AND (a.gold, a.silver, a.bronze) <> (b.gold, b.silver, b.bronze)
)
SELECT *, beats = (SELECT count(*) FROM s o WHERE o.year = t.year AND o.season IS NOT DISTINCT FROM t.season) - 1 AS undisputed
FROM (
  SELECT s.*,
    (SELECT count(*) FROM won w WHERE w.year = s.year AND w.season IS NOT DISTINCT FROM s.season AND w.winner = s.country) AS beats,
    (SELECT count(*) FROM won w WHERE w.year = s.year AND w.season IS NOT DISTINCT FROM s.season AND w.loser = s.country) AS beaten_by
  FROM s
) t
"""

SHARE_CHANGE_DRIVERS_SQL = f"""
WITH m AS (SELECT *, year >= 1960 AS late FROM ({MEDAL_TABLE_SQL}) WHERE year <> 0),
season_total AS (SELECT season, late, sum(total) AS n FROM m GROUP BY ALL HAVING sum(total) > 0),
part AS (
  SELECT season, discipline_id, late, sum(total) AS n, coalesce(sum(total) FILTER (WHERE country = '{DEFAULT_FOCUS_COUNTRY}'), 0) AS own
  FROM m GROUP BY ALL HAVING sum(total) > 0
),
named AS (SELECT season, discipline_id, max(discipline) AS discipline FROM m GROUP BY ALL HAVING sum(total) > 0),
f AS (
  SELECT d.*, coalesce(b.n, 0) / tb.n AS w0, coalesce(a.n, 0) / ta.n AS w1,
         coalesce(b.own / b.n, a.own / a.n) AS s0, coalesce(a.own / a.n, b.own / b.n) AS s1
  FROM named d
  JOIN season_total tb ON tb.season IS NOT DISTINCT FROM d.season AND NOT tb.late
  JOIN season_total ta ON ta.season IS NOT DISTINCT FROM d.season AND ta.late
  LEFT JOIN part b ON b.season IS NOT DISTINCT FROM d.season AND b.discipline_id IS NOT DISTINCT FROM d.discipline_id AND NOT b.late
  LEFT JOIN part a ON a.season IS NOT DISTINCT FROM d.season AND a.discipline_id IS NOT DISTINCT FROM d.discipline_id AND a.late
)
SELECT season, discipline_id, discipline, (s1 - s0) * (w0 + w1) / 2 AS results_effect, (w1 - w0) * (s0 + s1) / 2 AS programme_effect
FROM f
"""
